-- Questions without an author.
SELECT * FROM questions WHERE user_id IS NULL
