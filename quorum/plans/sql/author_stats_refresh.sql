-- Activity and karma of every user.
WITH s AS (
  SELECT u.id AS user_id,
    (SELECT count(*) FROM questions q WHERE q.user_id = u.id) AS num_questions,
    (SELECT count(*) FROM replies r WHERE r.user_id = u.id) AS num_replies,
    (SELECT count(*) FROM question_follows f WHERE f.user_id = u.id
        AND f.question_id IN (SELECT id FROM questions)) AS num_follows,
    (SELECT count(DISTINCT l.question_id) FROM question_likes l WHERE l.user_id = u.id
        AND l.question_id IN (SELECT id FROM questions)) AS num_liked,
    (SELECT count(*) FROM question_likes l JOIN questions q ON q.id = l.question_id
        WHERE q.user_id = u.id) AS likes_received
  FROM users u
)
SELECT *, CASE WHEN num_questions > 0 THEN likes_received // num_questions END AS average FROM s
