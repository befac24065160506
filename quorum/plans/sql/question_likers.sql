-- One row per like row with an existing liker.
SELECT l.question_id, u.id AS user_id, u.fname, u.lname
FROM question_likes l JOIN users u ON u.id = l.user_id
WHERE l.question_id IS NOT NULL
