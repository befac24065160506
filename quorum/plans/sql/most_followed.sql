-- Ten most-followed existing questions, ties to the lower id.
SELECT row_number() OVER (ORDER BY n DESC, id) AS rank, id, title, body, user_id, n AS num_follows
FROM (SELECT q.id, q.title, q.body, q.user_id, count(*) AS n
      FROM questions q JOIN question_follows f ON f.question_id = q.id
      GROUP BY q.id, q.title, q.body, q.user_id)
ORDER BY rank LIMIT 10
