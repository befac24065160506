-- Rows per existing question named by at least one row of question_likes.
SELECT q.id AS question_id, count(*) AS num_likes
FROM questions q JOIN question_likes e ON e.question_id = q.id
GROUP BY q.id
