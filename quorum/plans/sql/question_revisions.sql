-- Every version of each question: the stored row, then each successful save by seq.
WITH effective AS (
    SELECT DISTINCT seq, id, title, body, user_id
    FROM question_saves
    WHERE title IS NOT NULL AND body IS NOT NULL
), inserts AS (
    SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY seq) AS id, seq, title, body, user_id
    FROM effective
    WHERE id IS NULL
), versions AS (
    SELECT id, NULL AS seq, title, body, user_id FROM questions
    UNION ALL
    SELECT * FROM inserts
    UNION ALL
    SELECT id, seq, title, body, user_id FROM effective WHERE id IN (SELECT id FROM questions)
)
SELECT id, row_number() OVER w AS version, seq AS from_seq, lead(seq) OVER w AS to_seq, title, body, user_id
FROM versions
WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
