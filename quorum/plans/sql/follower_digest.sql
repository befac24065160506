-- New replies by others on each followed question, counted reply by reply.
WITH fresh AS (SELECT DISTINCT * FROM reply_saves WHERE id IS NULL AND user_id IS NOT NULL AND body IS NOT NULL),
pairs AS (SELECT DISTINCT user_id, question_id FROM question_follows)
SELECT p.user_id, p.question_id, q.title, count(*) AS num_new_replies
FROM pairs p JOIN users u ON u.id = p.user_id JOIN questions q ON q.id = p.question_id
JOIN fresh r ON r.question_id = p.question_id AND r.user_id <> p.user_id
GROUP BY p.user_id, p.question_id, q.title
