-- P10/P90 box statistics of per-model gaps for each date, with the model's date range.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
g AS (
    SELECT chute_id, CAST((started_at AT TIME ZONE 'UTC') AS DATE) AS "date",
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
v AS (SELECT chute_id, "date", iat FROM g WHERE rn > 1),
q AS (
    SELECT chute_id, "date", count(*) AS n, avg(iat) AS mean, quantile_cont(iat, 0.25) AS q1,
           quantile_cont(iat, 0.5) AS median, quantile_cont(iat, 0.75) AS q3,
           quantile_cont(iat, 0.1) AS p10, quantile_cont(iat, 0.9) AS p90
    FROM v GROUP BY 1, 2
),
w AS (
    SELECT q.chute_id, q."date",
           least(any_value(q.q1), min(v.iat) FILTER (WHERE v.iat >= q.p10)) AS whisker_lo,
           greatest(any_value(q.q3), max(v.iat) FILTER (WHERE v.iat <= q.p90)) AS whisker_hi,
           count(*) FILTER (WHERE v.iat < q.p10 OR v.iat > q.p90) AS n_outliers
    FROM q JOIN v USING (chute_id, "date") GROUP BY 1, 2
)
SELECT q.chute_id, q."date", n, mean, q1, median, q3, p10, p90, whisker_lo, whisker_hi, n_outliers,
       CAST(count(*) OVER (PARTITION BY q.chute_id) AS INTEGER) AS days_with_data,
       min(q."date") OVER (PARTITION BY q.chute_id) AS first_date,
       max(q."date") OVER (PARTITION BY q.chute_id) AS last_date
FROM q JOIN w USING (chute_id, "date")
