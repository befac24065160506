-- Like rows per question, 0 when unliked (joined first, then counted).
SELECT q.id AS question_id, count(l.id) AS num_likes
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY q.id
