-- Likes and follows of each user by UTC day, replays once.
WITH made AS (
  SELECT user_id, created_at, 1 AS is_like FROM (SELECT DISTINCT * FROM new_likes)
  UNION ALL SELECT user_id, created_at, 0 FROM (SELECT DISTINCT * FROM new_follows)
)
SELECT user_id, CAST(epoch_us(created_at) // 86400000000 AS INTEGER) + DATE '1970-01-01' AS day,
  CAST(sum(is_like) AS BIGINT) AS num_likes, CAST(sum(1 - is_like) AS BIGINT) AS num_follows
FROM made WHERE user_id IS NOT NULL GROUP BY ALL
