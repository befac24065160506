-- Violation count of each of the 18 declared rules.
SELECT 'not_null' AS "check", 'users' AS table_name, 'fname' AS column_name, count(*) FILTER (WHERE fname IS NULL) AS num_violations FROM users
UNION ALL SELECT 'not_null', 'users', 'lname', count(*) FILTER (WHERE lname IS NULL) FROM users
UNION ALL SELECT 'not_null', 'questions', 'title', count(*) FILTER (WHERE title IS NULL) FROM questions
UNION ALL SELECT 'not_null', 'questions', 'body', count(*) FILTER (WHERE body IS NULL) FROM questions
UNION ALL SELECT 'not_null', 'replies', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM replies
UNION ALL SELECT 'not_null', 'replies', 'body', count(*) FILTER (WHERE body IS NULL) FROM replies
UNION ALL SELECT 'primary_key', 'users', 'id', count(*) FILTER (WHERE id IS NULL OR id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)) FROM users
UNION ALL SELECT 'primary_key', 'questions', 'id', count(*) FILTER (WHERE id IS NULL OR id IN (SELECT id FROM questions GROUP BY id HAVING count(*) > 1)) FROM questions
UNION ALL SELECT 'primary_key', 'replies', 'id', count(*) FILTER (WHERE id IS NULL OR id IN (SELECT id FROM replies GROUP BY id HAVING count(*) > 1)) FROM replies
UNION ALL SELECT 'primary_key', 'question_follows', 'id', count(*) FILTER (WHERE id IS NULL OR id IN (SELECT id FROM question_follows GROUP BY id HAVING count(*) > 1)) FROM question_follows
UNION ALL SELECT 'primary_key', 'question_likes', 'id', count(*) FILTER (WHERE id IS NULL OR id IN (SELECT id FROM question_likes GROUP BY id HAVING count(*) > 1)) FROM question_likes
UNION ALL SELECT 'foreign_key', 'questions', 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) FROM questions
UNION ALL SELECT 'foreign_key', 'replies', 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) FROM replies
UNION ALL SELECT 'foreign_key', 'question_follows', 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) FROM question_follows
UNION ALL SELECT 'foreign_key', 'question_likes', 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)) FROM question_likes
UNION ALL SELECT 'foreign_key', 'question_follows', 'question_id', count(*) FILTER (WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL)) FROM question_follows
UNION ALL SELECT 'foreign_key', 'question_likes', 'question_id', count(*) FILTER (WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL)) FROM question_likes
UNION ALL SELECT 'foreign_key', 'replies', 'parent_id', count(*) FILTER (WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM replies WHERE id IS NOT NULL)) FROM replies
