-- Every ancestor of every reply through existing parents, with its distance.
WITH RECURSIVE walk(reply_id, ancestor_id, distance) AS (
  SELECT c.id, p.id, 1 FROM replies c JOIN replies p ON p.id = c.parent_id
  UNION ALL
  SELECT w.reply_id, p.id, w.distance + 1
  FROM walk w JOIN replies a ON a.id = w.ancestor_id JOIN replies p ON p.id = a.parent_id
)
SELECT reply_id, ancestor_id, distance::BIGINT AS distance FROM walk
