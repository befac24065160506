-- New likes and follows, replays once, numbered by seq after the largest id of their table.
SELECT 'question_likes' AS table_name,
  (SELECT coalesce(max(id), 0) FROM question_likes) + row_number() OVER (ORDER BY seq) AS id, seq, user_id, question_id
FROM (SELECT DISTINCT * FROM new_likes)
UNION ALL
SELECT 'question_follows',
  (SELECT coalesce(max(id), 0) FROM question_follows) + row_number() OVER (ORDER BY seq), seq, user_id, question_id
FROM (SELECT DISTINCT * FROM new_follows)
