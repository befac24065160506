-- What a release changes in each table, with everything pending applied.
WITH us AS (SELECT DISTINCT * FROM user_saves WHERE fname IS NOT NULL AND lname IS NOT NULL),
qs AS (SELECT DISTINCT * FROM question_saves WHERE title IS NOT NULL AND body IS NOT NULL),
rs AS (SELECT DISTINCT * FROM reply_saves WHERE user_id IS NOT NULL AND body IS NOT NULL),
new_users AS (
  SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id, fname, lname FROM us WHERE id IS NULL
  UNION ALL SELECT id, fname, lname FROM users WHERE id NOT IN (SELECT id FROM us WHERE id IS NOT NULL)
  UNION ALL SELECT id, fname, lname FROM us WHERE id IN (SELECT id FROM users) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
new_questions AS (
  SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id, title, body, user_id FROM qs WHERE id IS NULL
  UNION ALL SELECT id, title, body, user_id FROM questions WHERE id NOT IN (SELECT id FROM qs WHERE id IS NOT NULL)
  UNION ALL SELECT id, title, body, user_id FROM qs WHERE id IN (SELECT id FROM questions) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
saved_replies AS (
  SELECT (SELECT coalesce(max(id), 0) FROM replies) + row_number() OVER (ORDER BY seq) AS id, parent_id, question_id, user_id, body FROM rs WHERE id IS NULL
  UNION ALL SELECT id, parent_id, question_id, user_id, body FROM replies WHERE id NOT IN (SELECT id FROM rs WHERE id IS NOT NULL)
  UNION ALL SELECT id, parent_id, question_id, user_id, body FROM rs WHERE id IN (SELECT id FROM replies) QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
sent AS (
  SELECT *, user_id IS NULL OR body IS NULL OR id IN (SELECT id FROM saved_replies) OR count(*) OVER (PARTITION BY id) > 1 AS faulty
  FROM (SELECT DISTINCT * FROM reply_batches)
),
new_replies AS (
  SELECT * FROM saved_replies
  UNION ALL SELECT id, parent_id, question_id, user_id, body FROM sent WHERE batch_id NOT IN (SELECT batch_id FROM sent WHERE faulty)
),
follows AS (
  SELECT user_id, question_id FROM question_follows
  UNION ALL SELECT user_id, question_id FROM (SELECT DISTINCT * FROM new_follows)
),
likes AS (
  SELECT user_id, question_id FROM question_likes
  UNION ALL SELECT user_id, question_id FROM (SELECT DISTINCT * FROM new_likes)
),
sizes AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_before, (SELECT count(*) FROM new_users) AS rows_after,
    (SELECT count(*) FROM users o JOIN new_users n USING (id) WHERE (o.fname, o.lname) IS DISTINCT FROM (n.fname, n.lname)) AS rows_changed,
    0 AS num_orphans
  UNION ALL
  SELECT 'questions', (SELECT count(*) FROM questions), (SELECT count(*) FROM new_questions),
    (SELECT count(*) FROM questions o JOIN new_questions n USING (id)
     WHERE o.title <> n.title OR o.body <> n.body OR o.user_id IS DISTINCT FROM n.user_id),
    (SELECT count(*) FROM new_questions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM new_users))
  UNION ALL
  SELECT 'replies', (SELECT count(*) FROM replies), (SELECT count(*) FROM new_replies),
    (SELECT count(*) FROM replies o JOIN new_replies n USING (id)
     WHERE o.parent_id IS DISTINCT FROM n.parent_id OR o.question_id IS DISTINCT FROM n.question_id OR o.user_id <> n.user_id OR o.body <> n.body),
    (SELECT count(*) FROM new_replies
     WHERE user_id NOT IN (SELECT id FROM new_users) OR parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM new_replies))
  UNION ALL
  SELECT 'question_follows', (SELECT count(*) FROM question_follows), (SELECT count(*) FROM follows), 0,
    (SELECT count(*) FROM follows WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM new_users)
      OR question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM new_questions))
  UNION ALL
  SELECT 'question_likes', (SELECT count(*) FROM question_likes), (SELECT count(*) FROM likes), 0,
    (SELECT count(*) FROM likes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM new_users)
      OR question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM new_questions))
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_changed, rows_after, num_orphans FROM sizes
