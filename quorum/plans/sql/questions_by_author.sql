-- Questions whose author is an existing user.
SELECT * FROM questions WHERE user_id IN (SELECT id FROM users)
