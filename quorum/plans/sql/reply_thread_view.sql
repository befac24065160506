-- Every reply with its author, question title and parent's author.
SELECT r.id AS reply_id, r.question_id, r.parent_id, r.body,
       a.fname AS author_fname, a.lname AS author_lname, q.title AS question_title,
       pa.fname AS parent_fname, pa.lname AS parent_lname
FROM replies r
LEFT JOIN users a ON a.id = r.user_id
LEFT JOIN questions q ON q.id = r.question_id
LEFT JOIN replies p ON p.id = r.parent_id
LEFT JOIN users pa ON pa.id = p.user_id
