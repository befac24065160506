-- Likes received over questions written, truncated, per existing author.
SELECT q.user_id, count(l.id) AS num_likes, count(DISTINCT q.id) AS num_questions,
       count(l.id) // count(DISTINCT q.id) AS average
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
WHERE q.user_id IN (SELECT id FROM users)
GROUP BY q.user_id
