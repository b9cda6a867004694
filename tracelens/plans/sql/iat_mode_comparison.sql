-- Per model, P10/P90 box statistics of gaps across all users and within each user.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
m AS (
    SELECT 'model' AS mode, chute_id,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
u AS (
    SELECT 'user' AS mode, chute_id,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WHERE user_id <> ''
    WINDOW w AS (PARTITION BY chute_id, user_id ORDER BY started_at, invocation_id)
),
v AS (SELECT mode, chute_id, iat FROM m WHERE rn > 1 UNION ALL SELECT mode, chute_id, iat FROM u WHERE rn > 1),
q AS (
    SELECT chute_id, mode, count(*) AS n, avg(iat) AS mean, quantile_cont(iat, 0.25) AS q1,
           quantile_cont(iat, 0.5) AS median, quantile_cont(iat, 0.75) AS q3,
           quantile_cont(iat, 0.1) AS p10, quantile_cont(iat, 0.9) AS p90
    FROM v GROUP BY 1, 2
),
w AS (
    SELECT q.chute_id, q.mode,
           least(any_value(q.q1), min(v.iat) FILTER (WHERE v.iat >= q.p10)) AS whisker_lo,
           greatest(any_value(q.q3), max(v.iat) FILTER (WHERE v.iat <= q.p90)) AS whisker_hi,
           count(*) FILTER (WHERE v.iat < q.p10 OR v.iat > q.p90) AS n_outliers
    FROM q JOIN v USING (chute_id, mode) GROUP BY 1, 2
),
both_modes AS (SELECT chute_id FROM q GROUP BY 1 HAVING count(*) = 2)
SELECT q.chute_id, q.mode, n, mean, q1, median, q3, p10, p90, whisker_lo, whisker_hi, n_outliers
FROM q JOIN w USING (chute_id, mode) JOIN both_modes USING (chute_id)
