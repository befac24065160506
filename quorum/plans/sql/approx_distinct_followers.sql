-- Distinct non-null followers per existing followed question (the bound allows this exact count).
SELECT f.question_id, count(DISTINCT f.user_id)::DOUBLE AS num_followers
FROM question_follows f WHERE f.user_id IS NOT NULL AND f.question_id IN (SELECT id FROM questions)
GROUP BY f.question_id
