-- Across users, Tukey box statistics of each per-user gap statistic.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
g AS (
    SELECT user_id, (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS iat
    FROM r WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY started_at, invocation_id)
),
s AS (
    SELECT user_id, avg(iat) AS mean, quantile_cont(iat, 0.5) AS median,
           quantile_cont(iat, 0.1) AS p10, quantile_cont(iat, 0.25) AS p25,
           quantile_cont(iat, 0.75) AS p75, quantile_cont(iat, 0.9) AS p90
    FROM g WHERE iat IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
),
l AS (UNPIVOT s ON mean, median, p10, p25, p75, p90 INTO NAME measure VALUE value),
q AS (
    SELECT measure, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM l GROUP BY 1
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.measure, any_value(f.n) AS n, any_value(f.mean) AS mean, any_value(f.q1) AS q1,
       any_value(f.median) AS median, any_value(f.q3) AS q3,
       least(any_value(f.q1), min(l.value) FILTER (WHERE l.value >= f.lo)) AS whisker_lo,
       greatest(any_value(f.q3), max(l.value) FILTER (WHERE l.value <= f.hi)) AS whisker_hi,
       count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS n_outliers
FROM f JOIN l USING (measure) GROUP BY f.measure
