-- For each user, the most-liked unknown questions by authors whose questions they liked.
WITH authors AS (
    SELECT DISTINCT l.user_id, q.user_id AS author_id
    FROM question_likes l
    JOIN users u ON u.id = l.user_id
    JOIN questions q ON q.id = l.question_id
    WHERE q.user_id IS NOT NULL AND q.user_id <> l.user_id
), known AS (
    SELECT user_id, question_id FROM question_likes
    UNION
    SELECT user_id, question_id FROM question_follows
), counts AS (
    SELECT question_id, count(*) AS n FROM question_likes GROUP BY question_id
), ranked AS (
    SELECT a.user_id, q.id AS question_id, q.title, a.author_id, coalesce(c.n, 0) AS num_likes,
           row_number() OVER (PARTITION BY a.user_id ORDER BY coalesce(c.n, 0) DESC, q.id) AS rank
    FROM authors a
    JOIN questions q ON q.user_id = a.author_id
    LEFT JOIN counts c ON c.question_id = q.id
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = a.user_id AND k.question_id = q.id)
)
SELECT user_id, rank, question_id, title, author_id, num_likes
FROM ranked
WHERE rank <= 10
