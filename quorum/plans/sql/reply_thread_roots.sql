-- Root, depth and broken flag of every reply, walking existing parents one level at a time.
WITH RECURSIVE walk(reply_id, cur, depth) AS (
  SELECT id, id, 0 FROM replies
  UNION ALL
  SELECT w.reply_id, p.id, w.depth + 1
  FROM walk w JOIN replies c ON c.id = w.cur JOIN replies p ON p.id = c.parent_id
)
SELECT w.reply_id, w.cur AS root_id, w.depth::BIGINT AS depth, (r.parent_id IS NOT NULL) AS broken
FROM (SELECT reply_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY reply_id) w
JOIN replies r ON r.id = w.cur
