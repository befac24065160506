-- Non-null ids held by more than one row.
SELECT 'users' AS table_name, id, count(*) AS num_rows FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'questions', id, count(*) FROM questions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'replies', id, count(*) FROM replies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'question_follows', id, count(*) FROM question_follows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'question_likes', id, count(*) FROM question_likes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
