-- Per model and idle timeout, the stretches in which the model is loaded: a stretch starts where a request
-- comes later than the timeout after all earlier ones have ended.
WITH r AS (
    SELECT chute_id, epoch_us(started_at) AS a, greatest(epoch_us(started_at), epoch_us(completed_at)) AS b
    FROM (SELECT DISTINCT ON (invocation_id) * FROM invocations)
),
e AS (SELECT *, max(b) OVER (PARTITION BY chute_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done FROM r),
w AS (SELECT chute_id, sum(greatest(b - greatest(a, coalesce(done, a)), 0)) AS work FROM e GROUP BY 1),
s AS (
    SELECT chute_id, seconds, a, b,
           sum(CASE WHEN done IS NULL OR a > done + seconds * 1000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY chute_id, seconds ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS stretch
    FROM e CROSS JOIN (SELECT unnest([60, 300, 900, 3600])::BIGINT AS seconds)
),
l AS (SELECT chute_id, seconds, stretch, count(*) AS n, max(b) - min(a) + seconds * 1000000 AS loaded FROM s GROUP BY 1, 2, 3)
SELECT chute_id, seconds AS timeout_seconds, sum(n)::BIGINT AS requests, count(*) AS cold_starts,
       sum(loaded) / 1000000 AS loaded_seconds, (sum(loaded) - any_value(work)) / 1000000 AS idle_seconds
FROM l JOIN w USING (chute_id) GROUP BY 1, 2
