-- Per non-empty user, sessions split where a request starts more than 1800 s after the user's previous one.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
u AS (SELECT user_id, invocation_id, started_at, chute_id FROM r WHERE user_id <> '' AND started_at IS NOT NULL),
g AS (SELECT *, (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS gap
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY started_at, invocation_id)),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY started_at, invocation_id ROWS UNBOUNDED PRECEDING) AS session
      FROM g)
SELECT user_id, CAST(session AS BIGINT) AS session, min(started_at) AS session_start, max(started_at) AS session_end,
       count(*) AS requests, count(DISTINCT chute_id) AS models,
       (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1e6 AS duration_seconds
FROM s GROUP BY 1, 2
