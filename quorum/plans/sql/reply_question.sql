-- Every reply with its question.
SELECT r.id AS reply_id, r.question_id, q.title, q.body, q.user_id AS author_id
FROM replies r LEFT JOIN questions q ON q.id = r.question_id
