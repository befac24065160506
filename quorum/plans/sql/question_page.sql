-- Every question with author name and like, follow and reply counts.
SELECT q.id AS question_id, q.title, q.user_id AS author_id, u.fname, u.lname,
       (SELECT count(*) FROM question_likes l WHERE l.question_id = q.id) AS num_likes,
       (SELECT count(*) FROM question_follows f WHERE f.question_id = q.id) AS num_follows,
       (SELECT count(*) FROM replies r WHERE r.question_id = q.id) AS num_replies
FROM questions q LEFT JOIN users u ON u.id = q.user_id
