-- New id of every successful insert in a batch of user saves.
SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT * FROM user_saves)
WHERE id IS NULL AND fname IS NOT NULL AND lname IS NOT NULL
