-- Summary statistics of gaps rounded to 6 decimals, per mode and model.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
gm AS (
    SELECT 'model' AS mode, chute_id,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
gu AS (
    SELECT 'user' AS mode, chute_id,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WHERE user_id <> '' WINDOW w AS (PARTITION BY chute_id, user_id ORDER BY started_at, invocation_id)
),
g AS (SELECT mode, chute_id, round_even(iat, 6) AS iat FROM gm WHERE rn > 1
      UNION ALL SELECT mode, chute_id, round_even(iat, 6) FROM gu WHERE rn > 1)
SELECT mode, chute_id, count(*) AS n_gaps, avg(iat) AS mean, quantile_disc(iat, 0.5) AS median_lower,
       stddev_pop(iat) AS std_pop, stddev_samp(iat) AS std_samp, min(iat) AS "min", max(iat) AS "max",
       quantile_cont(iat, 0.25) AS q1, quantile_cont(iat, 0.5) AS median, quantile_cont(iat, 0.75) AS q3
FROM g GROUP BY 1, 2
