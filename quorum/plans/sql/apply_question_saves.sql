-- Questions after a batch of saves: last successful update per known id wins, inserts numbered by seq.
WITH s AS (SELECT DISTINCT * FROM question_saves),
ok AS (SELECT * FROM s WHERE title IS NOT NULL AND body IS NOT NULL),
upd AS (
  SELECT id, arg_max(seq, seq) AS seq FROM ok WHERE id IN (SELECT id FROM questions) GROUP BY id
),
win AS (SELECT ok.id, ok.title, ok.body, ok.user_id FROM ok JOIN upd ON upd.id = ok.id AND upd.seq = ok.seq),
ins AS (
  SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id, title, body, user_id
  FROM ok WHERE id IS NULL
)
SELECT q.id, q.title, q.body, q.user_id FROM questions q WHERE q.id NOT IN (SELECT id FROM win)
UNION ALL SELECT * FROM win
UNION ALL SELECT * FROM ins
