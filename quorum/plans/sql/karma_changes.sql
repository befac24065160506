-- Karma before and after a batch of question saves and new likes, both counted from scratch.
WITH s AS (SELECT DISTINCT * FROM question_saves),
ok AS (SELECT * FROM s WHERE title IS NOT NULL AND body IS NOT NULL),
upd AS (
  SELECT id, arg_max(seq, seq) AS seq FROM ok WHERE id IN (SELECT id FROM questions) GROUP BY id
),
win AS (SELECT ok.id, ok.title, ok.body, ok.user_id FROM ok JOIN upd ON upd.id = ok.id AND upd.seq = ok.seq),
ins AS (
  SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id, title, body, user_id
  FROM ok WHERE id IS NULL
),
changed AS (
  SELECT q.id, q.title, q.body, q.user_id FROM questions q WHERE q.id NOT IN (SELECT id FROM win)
  UNION ALL SELECT * FROM win
  UNION ALL SELECT * FROM ins
),
all_likes AS (SELECT question_id FROM question_likes UNION ALL SELECT question_id FROM (SELECT DISTINCT * FROM new_likes)),
old_counts AS (SELECT question_id, count(*) AS n FROM question_likes GROUP BY question_id),
new_counts AS (SELECT question_id, count(*) AS n FROM all_likes GROUP BY question_id),
old AS (
  SELECT user_id, count(*) AS q, CAST(coalesce(sum(n), 0) AS BIGINT) AS l
  FROM questions LEFT JOIN old_counts ON question_id = id GROUP BY user_id
),
new AS (
  SELECT user_id, count(*) AS q, CAST(coalesce(sum(n), 0) AS BIGINT) AS l
  FROM changed LEFT JOIN new_counts ON question_id = id GROUP BY user_id
)
SELECT u.id AS user_id, coalesce(old.q, 0) AS num_questions_before, coalesce(old.l, 0) AS num_likes_before,
  old.l // old.q AS average_before, coalesce(new.q, 0) AS num_questions, coalesce(new.l, 0) AS num_likes, new.l // new.q AS average
FROM users u LEFT JOIN old ON old.user_id = u.id LEFT JOIN new ON new.user_id = u.id
WHERE coalesce(old.q, 0) <> coalesce(new.q, 0) OR coalesce(old.l, 0) <> coalesce(new.l, 0)
