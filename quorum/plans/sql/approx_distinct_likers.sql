-- Distinct non-null likers per existing liked question (the bound allows this exact count).
SELECT l.question_id, count(DISTINCT l.user_id)::DOUBLE AS num_likers
FROM question_likes l WHERE l.user_id IS NOT NULL AND l.question_id IN (SELECT id FROM questions)
GROUP BY l.question_id
