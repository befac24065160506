-- One row per distinct (liker, existing question) pair.
SELECT DISTINCT l.user_id, q.id AS question_id, q.title, q.body, q.user_id AS author_id
FROM question_likes l JOIN questions q ON q.id = l.question_id
WHERE l.user_id IS NOT NULL
