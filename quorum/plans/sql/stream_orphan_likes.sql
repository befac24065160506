-- Like rows naming a missing question, a missing user, or both.
SELECT id, user_id, question_id,
       CASE WHEN mq AND mu THEN 'both' WHEN mq THEN 'question' ELSE 'user' END AS missing
FROM (SELECT l.*,
             l.question_id IS NOT NULL AND l.question_id NOT IN (SELECT id FROM questions) AS mq,
             l.user_id IS NOT NULL AND l.user_id NOT IN (SELECT id FROM users) AS mu
      FROM question_likes l)
WHERE mq OR mu
