-- Per model, share of gap pairs in a 50 x 50 grid of log10 milliseconds of gap against next gap.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
m AS (
    SELECT chute_id, started_at, invocation_id,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
p AS (
    SELECT chute_id, iat AS cur, lead(iat) OVER (PARTITION BY chute_id ORDER BY started_at, invocation_id) AS nxt
    FROM m WHERE rn > 1
),
pts AS (
    SELECT chute_id, log10(least(greatest(cur, 0.001), 10000.0) * 1000.0 + 1e-6) AS x,
           log10(least(greatest(nxt, 0.001), 10000.0) * 1000.0 + 1e-6) AS y
    FROM p WHERE nxt IS NOT NULL
),
rg AS (
    SELECT chute_id, count(*) AS pairs,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
           CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
           CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi
    FROM pts GROUP BY 1
),
b AS (
    SELECT pts.chute_id, rg.pairs, rg.xlo, rg.xhi, rg.ylo, rg.yhi,
           CAST(least(greatest(floor((x - xlo) / (xhi - xlo) * 50.0), 0), 49) AS INTEGER) AS x_bin,
           CAST(least(greatest(floor((y - ylo) / (yhi - ylo) * 50.0), 0), 49) AS INTEGER) AS y_bin
    FROM pts JOIN rg USING (chute_id)
)
SELECT chute_id, x_bin, y_bin,
       any_value(xlo) + (any_value(xhi) - any_value(xlo)) / 50.0 * x_bin AS x_lo,
       CASE WHEN x_bin = 49 THEN any_value(xhi) ELSE any_value(xlo) + (any_value(xhi) - any_value(xlo)) / 50.0 * (x_bin + 1) END AS x_hi,
       any_value(ylo) + (any_value(yhi) - any_value(ylo)) / 50.0 * y_bin AS y_lo,
       CASE WHEN y_bin = 49 THEN any_value(yhi) ELSE any_value(ylo) + (any_value(yhi) - any_value(ylo)) / 50.0 * (y_bin + 1) END AS y_hi,
       count(*) AS n, count(*) / any_value(pairs) AS p
FROM b GROUP BY 1, 2, 3
