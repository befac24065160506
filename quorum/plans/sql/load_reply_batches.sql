-- Batches of replies with their faults; one fault rejects a batch.
WITH sent AS (SELECT DISTINCT * FROM reply_batches),
checked AS (
  SELECT batch_id, user_id IS NULL OR body IS NULL AS is_null,
    id IN (SELECT id FROM replies) OR count(*) OVER (PARTITION BY id) > 1 AS is_taken
  FROM sent
)
SELECT batch_id, count(*) AS num_rows, count(*) FILTER (is_null) AS num_nulls, count(*) FILTER (is_taken) AS num_taken,
  NOT bool_or(is_null OR is_taken) AS accepted
FROM checked GROUP BY batch_id
