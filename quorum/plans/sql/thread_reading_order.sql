-- Each reply's place in its thread: paths of ids sort in reading order.
WITH RECURSIVE walk AS (
    SELECT id, id AS root_id, [id] AS path
    FROM replies
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM replies)
    UNION ALL
    SELECT r.id, w.root_id, list_append(w.path, r.id)
    FROM walk w JOIN replies r ON r.parent_id = w.id
), below AS (
    SELECT ancestor, count(*) - 1 AS n
    FROM (SELECT unnest(path) AS ancestor FROM walk)
    GROUP BY ancestor
)
SELECT w.id AS reply_id, w.root_id,
       row_number() OVER (PARTITION BY w.root_id ORDER BY w.path) AS position,
       len(w.path) - 1 AS depth, b.n AS num_below
FROM walk w JOIN below b ON b.ancestor = w.id
