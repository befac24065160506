-- One row per follow row on an existing question.
SELECT f.user_id, q.id AS question_id, q.title, q.body, q.user_id AS author_id
FROM question_follows f JOIN questions q ON q.id = f.question_id
WHERE f.user_id IS NOT NULL
