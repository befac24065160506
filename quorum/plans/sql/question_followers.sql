-- One row per follow row with an existing follower.
SELECT f.question_id, u.id AS user_id, u.fname, u.lname
FROM question_follows f JOIN users u ON u.id = f.user_id
WHERE f.question_id IS NOT NULL
