-- Per model, Pearson and Spearman (average ranks) of input against output tokens.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
t AS (SELECT chute_id, CAST(input_tokens AS DOUBLE) AS x, CAST(output_tokens AS DOUBLE) AS y FROM r
      WHERE input_tokens IS NOT NULL AND output_tokens IS NOT NULL),
rk AS (
    SELECT chute_id, x, y,
           rank() OVER (PARTITION BY chute_id ORDER BY x) + (count(*) OVER (PARTITION BY chute_id, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY chute_id ORDER BY y) + (count(*) OVER (PARTITION BY chute_id, y) - 1) / 2.0 AS ry
    FROM t
),
a AS (
    SELECT chute_id, count(*) AS n,
           covar_pop(x, y) AS cxy, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
           covar_pop(rx, ry) AS crr, stddev_pop(rx) AS srx, stddev_pop(ry) AS sry
    FROM rk GROUP BY 1
)
SELECT chute_id, n,
       CASE WHEN n >= 3 AND sx * sy > 0 THEN greatest(-1.0, least(1.0, cxy / (sx * sy))) END AS pearson,
       CASE WHEN n >= 3 AND srx * sry > 0 THEN greatest(-1.0, least(1.0, crr / (srx * sry))) END AS spearman
FROM a
