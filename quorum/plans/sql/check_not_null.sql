-- Required columns holding nulls, with their null counts.
SELECT * FROM (
  SELECT 'users' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS num_nulls FROM users
  UNION ALL SELECT 'users', 'fname', count(*) FILTER (WHERE fname IS NULL) FROM users
  UNION ALL SELECT 'users', 'lname', count(*) FILTER (WHERE lname IS NULL) FROM users
  UNION ALL SELECT 'questions', 'id', count(*) FILTER (WHERE id IS NULL) FROM questions
  UNION ALL SELECT 'questions', 'title', count(*) FILTER (WHERE title IS NULL) FROM questions
  UNION ALL SELECT 'questions', 'body', count(*) FILTER (WHERE body IS NULL) FROM questions
  UNION ALL SELECT 'replies', 'id', count(*) FILTER (WHERE id IS NULL) FROM replies
  UNION ALL SELECT 'replies', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM replies
  UNION ALL SELECT 'replies', 'body', count(*) FILTER (WHERE body IS NULL) FROM replies
  UNION ALL SELECT 'question_follows', 'id', count(*) FILTER (WHERE id IS NULL) FROM question_follows
  UNION ALL SELECT 'question_likes', 'id', count(*) FILTER (WHERE id IS NULL) FROM question_likes
) WHERE num_nulls > 0
