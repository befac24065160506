-- Replies on existing questions, any depth.
SELECT * FROM replies WHERE question_id IN (SELECT id FROM questions)
