-- Per user across models, statistics of unfloored gaps, for users with at least 2 gaps.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
g AS (
    SELECT user_id, (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS iat
    FROM r WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY started_at, invocation_id)
)
SELECT user_id, count(*) AS count, avg(iat) AS mean, quantile_cont(iat, 0.5) AS median,
       quantile_cont(iat, 0.1) AS p10, quantile_cont(iat, 0.25) AS p25,
       quantile_cont(iat, 0.75) AS p75, quantile_cont(iat, 0.9) AS p90
FROM g WHERE iat IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
