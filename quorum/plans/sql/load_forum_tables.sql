-- Rows read, stored and rejected per table (null required column or repeated id).
SELECT table_name, num_rows, num_loaded, num_rows - num_loaded AS num_rejected FROM (
SELECT 'users' AS table_name, count(*) AS num_rows,
       count(*) FILTER (WHERE id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL
                        AND id NOT IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS num_loaded
FROM users
UNION ALL SELECT 'questions', count(*),
       count(*) FILTER (WHERE id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
                        AND id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
FROM questions
UNION ALL SELECT 'replies', count(*),
       count(*) FILTER (WHERE id IS NOT NULL AND user_id IS NOT NULL AND body IS NOT NULL
                        AND id NOT IN (SELECT id FROM replies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
FROM replies
UNION ALL SELECT 'question_follows', count(*),
       count(*) FILTER (WHERE id IS NOT NULL
                        AND id NOT IN (SELECT id FROM question_follows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
FROM question_follows
UNION ALL SELECT 'question_likes', count(*),
       count(*) FILTER (WHERE id IS NOT NULL
                        AND id NOT IN (SELECT id FROM question_likes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
FROM question_likes
)
