-- Rows per existing question named by at least one row of question_follows.
SELECT q.id AS question_id, count(*) AS num_follows
FROM questions q JOIN question_follows e ON e.question_id = q.id
GROUP BY q.id
