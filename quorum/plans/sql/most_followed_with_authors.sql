-- Ten most-followed existing questions with author names.
SELECT b.rank, b.id, b.title, b.user_id, u.fname, u.lname, b.n AS num_follows
FROM (SELECT row_number() OVER (ORDER BY n DESC, id) AS rank, id, title, user_id, n
      FROM (SELECT q.id, q.title, q.user_id, count(*) AS n
            FROM questions q JOIN question_follows f ON f.question_id = q.id
            GROUP BY q.id, q.title, q.user_id)
      ORDER BY rank LIMIT 10) b
LEFT JOIN users u ON u.id = b.user_id
