-- Rows that refer to nothing, and whatever refers to those.
WITH RECURSIVE gone_questions AS (
  SELECT id FROM questions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
),
kept_questions AS (SELECT id FROM questions WHERE id NOT IN (SELECT id FROM gone_questions)),
gone_replies AS (
  SELECT id FROM replies
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
    OR parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM replies)
  UNION
  SELECT r.id FROM replies r JOIN gone_replies g ON r.parent_id = g.id
)
SELECT 'questions' AS table_name, id FROM gone_questions
UNION ALL SELECT 'replies', id FROM gone_replies
UNION ALL SELECT 'question_follows', id FROM question_follows
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  OR question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM kept_questions)
UNION ALL SELECT 'question_likes', id FROM question_likes
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  OR question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM kept_questions)
