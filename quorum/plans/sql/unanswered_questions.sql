-- Questions no reply names.
SELECT * FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
