-- Questions whose id is among the question ids named by like rows.
SELECT q.* FROM questions q
WHERE q.id IN (SELECT question_id FROM question_likes WHERE question_id IS NOT NULL)
