-- Posts of every user that is the lowest id holding its exact name pair.
WITH found AS (SELECT min(id) AS user_id FROM users GROUP BY fname, lname)
SELECT q.user_id, 'question' AS kind, q.id, q.id AS question_id, q.body AS text
FROM questions q JOIN found f ON q.user_id = f.user_id
UNION ALL
SELECT r.user_id, 'reply' AS kind, r.id, r.question_id, r.body AS text
FROM replies r JOIN found f ON r.user_id = f.user_id
