-- Ten authors with the highest truncated karma.
WITH k AS (
  SELECT q.user_id, count(l.id) AS num_likes, count(DISTINCT q.id) AS num_questions,
         count(l.id) // count(DISTINCT q.id) AS average
  FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
  WHERE q.user_id IN (SELECT id FROM users)
  GROUP BY q.user_id
), r AS (
  SELECT row_number() OVER (ORDER BY average DESC, num_likes DESC, user_id) AS rank, *
  FROM k ORDER BY rank LIMIT 10
)
SELECT r.rank, r.user_id, u.fname, u.lname, r.num_likes, r.num_questions, r.average
FROM r LEFT JOIN users u ON u.id = r.user_id
