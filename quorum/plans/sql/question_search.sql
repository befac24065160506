-- Questions that contain "don't" in any case, the most-liked first.
WITH counts AS (SELECT question_id, count(*) AS n FROM question_likes GROUP BY question_id)
SELECT row_number() OVER (ORDER BY coalesce(n, 0) DESC, id) AS rank, id, title, body, user_id, coalesce(n, 0) AS num_likes
FROM questions LEFT JOIN counts ON question_id = id
WHERE contains(lower(title), 'don''t') OR contains(lower(body), 'don''t')
