-- Size and depth of every thread, grouped by its root.
WITH RECURSIVE walk(reply_id, cur, depth) AS (
  SELECT id, id, 0 FROM replies
  UNION ALL
  SELECT w.reply_id, p.id, w.depth + 1
  FROM walk w JOIN replies c ON c.id = w.cur JOIN replies p ON p.id = c.parent_id
), roots AS (
  SELECT reply_id, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY reply_id
)
SELECT t.root_id, r.question_id, t.num_replies, t.max_depth, (r.parent_id IS NOT NULL) AS broken
FROM (SELECT root_id, count(*) AS num_replies, max(depth)::BIGINT AS max_depth FROM roots GROUP BY root_id) t
JOIN replies r ON r.id = t.root_id
