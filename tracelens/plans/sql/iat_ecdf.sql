-- Per mode and model, frequency and ECDF of gaps rounded half to even to 6 decimals.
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
g AS (SELECT mode, chute_id, round_even(iat, 6) AS iat FROM m WHERE rn > 1
      UNION ALL SELECT mode, chute_id, round_even(iat, 6) FROM u WHERE rn > 1),
c AS (SELECT mode, chute_id, iat, count(*) AS n FROM g GROUP BY 1, 2, 3)
SELECT mode, chute_id, iat, n,
       sum(n) OVER (PARTITION BY mode, chute_id ORDER BY iat) / sum(n) OVER (PARTITION BY mode, chute_id) AS cdf
FROM c
