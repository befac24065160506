-- The ten questions with the most likes created on each UTC day.
WITH liked AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, question_id, count(*) AS num_likes
  FROM (SELECT DISTINCT seq, CAST(created_at AS TIMESTAMPTZ) AS created_at, user_id, question_id FROM new_likes)
  WHERE question_id IN (SELECT id FROM questions) GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY num_likes DESC, question_id) AS rank, question_id, title, num_likes
FROM liked JOIN questions ON id = question_id
QUALIFY rank <= 10
