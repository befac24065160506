-- Replies whose author is an existing user.
SELECT * FROM replies WHERE user_id IN (SELECT id FROM users)
