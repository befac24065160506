-- Summary of an all-or-nothing append of the inserts in a batch of question saves.
WITH src AS (SELECT DISTINCT seq, saved_at, title, body, user_id FROM question_saves WHERE id IS NULL),
st AS (SELECT count(*) AS n, count(*) FILTER (WHERE title IS NULL OR body IS NULL) AS bad FROM src),
base AS (SELECT coalesce(max(id), 0) AS m FROM questions)
SELECT n AS num_source, CASE WHEN bad > 0 THEN 0 ELSE n END AS num_appended, bad > 0 AS rejected,
       CASE WHEN bad = 0 AND n > 0 THEN m + 1 END AS first_id,
       CASE WHEN bad = 0 AND n > 0 THEN m + n END AS last_id
FROM st, base
