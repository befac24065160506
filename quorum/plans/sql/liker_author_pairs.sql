-- Like rows per (liker, author) pair.
SELECT l.user_id AS liker_id, q.user_id AS author_id, count(*) AS num_likes
FROM question_likes l JOIN questions q ON q.id = l.question_id
WHERE l.user_id IS NOT NULL AND q.user_id IS NOT NULL
GROUP BY l.user_id, q.user_id
