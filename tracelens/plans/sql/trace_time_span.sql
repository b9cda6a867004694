-- First and last start of each trace and the time between them.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
t AS (
    SELECT 'invocations' AS trace, started_at AS ts FROM r
    UNION ALL SELECT 'day_requests', "timestamp" FROM day_requests
)
SELECT trace, min(ts) AS first_start, max(ts) AS last_start,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds, count(*) AS requests
FROM t GROUP BY 1
