-- Like, follow and reply counts of every question.
SELECT q.id AS question_id,
       (SELECT count(*) FROM question_likes l WHERE l.question_id = q.id) AS num_likes,
       (SELECT count(*) FROM question_follows f WHERE f.question_id = q.id) AS num_follows,
       (SELECT count(*) FROM replies r WHERE r.question_id = q.id) AS num_replies
FROM questions q
