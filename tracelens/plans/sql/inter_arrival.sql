-- Per model, seconds since the previous request start, floored at 1 ms.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
g AS (
    SELECT chute_id, invocation_id, started_at,
           (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS gap,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
)
SELECT chute_id, invocation_id, started_at, greatest(gap, 0.001) AS iat,
       CAST(hour((started_at AT TIME ZONE 'UTC')) AS INTEGER) AS "hour", CAST((started_at AT TIME ZONE 'UTC') AS DATE) AS "date"
FROM g WHERE rn > 1
