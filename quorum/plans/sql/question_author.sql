-- Every question with its author's name, null when the author is missing.
SELECT q.id AS question_id, q.user_id, u.fname, u.lname
FROM questions q LEFT JOIN users u ON u.id = q.user_id
