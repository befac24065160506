-- Users after a batch of saves: last successful update per known id wins, inserts numbered by seq.
WITH s AS (SELECT DISTINCT * FROM user_saves),
ok AS (SELECT * FROM s WHERE fname IS NOT NULL AND lname IS NOT NULL),
upd AS (
  SELECT id, arg_max(fname, seq) AS fname, arg_max(lname, seq) AS lname
  FROM ok WHERE id IN (SELECT id FROM users) GROUP BY id
),
ins AS (
  SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id, fname, lname
  FROM ok WHERE id IS NULL
)
SELECT u.id, coalesce(p.fname, u.fname) AS fname, CASE WHEN p.id IS NULL THEN u.lname ELSE p.lname END AS lname
FROM users u LEFT JOIN upd p ON p.id = u.id
UNION ALL SELECT id, fname, lname FROM ins
