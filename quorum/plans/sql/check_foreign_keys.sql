-- Rows whose declared reference names no existing row.
SELECT 'questions' AS table_name, 'user_id' AS column_name, id, user_id AS missing_id FROM questions
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'replies', 'user_id', id, user_id FROM replies
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'question_follows', 'user_id', id, user_id FROM question_follows
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'question_likes', 'user_id', id, user_id FROM question_likes
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'question_follows', 'question_id', id, question_id FROM question_follows
  WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL)
UNION ALL SELECT 'question_likes', 'question_id', id, question_id FROM question_likes
  WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL)
UNION ALL SELECT 'replies', 'parent_id', id, parent_id FROM replies
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM replies WHERE id IS NOT NULL)
