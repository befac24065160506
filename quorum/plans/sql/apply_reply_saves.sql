-- Replies after a batch of saves: last successful update per known id wins, inserts numbered by seq.
WITH s AS (SELECT DISTINCT * FROM reply_saves),
ok AS (SELECT * FROM s WHERE user_id IS NOT NULL AND body IS NOT NULL),
upd AS (SELECT id, max(seq) AS seq FROM ok WHERE id IN (SELECT id FROM replies) GROUP BY id),
win AS (
  SELECT ok.id, ok.parent_id, ok.question_id, ok.user_id, ok.body
  FROM ok JOIN upd ON upd.id = ok.id AND upd.seq = ok.seq
),
ins AS (
  SELECT (SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq) AS id,
    parent_id, question_id, user_id, body
  FROM ok WHERE id IS NULL
)
SELECT id, parent_id, question_id, user_id, body FROM replies WHERE id NOT IN (SELECT id FROM win)
UNION ALL SELECT * FROM win
UNION ALL SELECT * FROM ins
