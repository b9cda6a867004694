-- Per model, the cutoff and exponent of the power law closest to its long gaps.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
g AS (
    SELECT chute_id, (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS gap
    FROM r WHERE started_at IS NOT NULL WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
x AS (SELECT chute_id, greatest(gap, 0.001) AS iat, count(*) OVER (PARTITION BY chute_id) AS gaps FROM g WHERE gap IS NOT NULL),
c AS (SELECT pow(10::DOUBLE, k / 10) AS cutoff FROM range(-20, 51) AS t(k)),
t AS (
    SELECT *, count(*) OVER tail AS n, sum(ln(iat / cutoff)) OVER tail AS logs,
           count(*) OVER (tail ORDER BY iat) AS upto, rank() OVER (tail ORDER BY iat) - 1 AS below
    FROM x JOIN c ON iat >= cutoff WINDOW tail AS (PARTITION BY chute_id, cutoff)
),
d AS (
    SELECT chute_id, cutoff, any_value(gaps) AS gaps, any_value(n) AS tail_gaps, any_value(1 + n / logs) AS alpha,
           max(greatest(abs(upto / n - (1 - pow(iat / cutoff, -n / logs))), abs(below / n - (1 - pow(iat / cutoff, -n / logs))))) AS distance
    FROM t WHERE n >= 50 AND logs > 0 GROUP BY chute_id, cutoff
)
SELECT chute_id, gaps, cutoff, tail_gaps, alpha, distance
FROM d QUALIFY row_number() OVER (PARTITION BY chute_id ORDER BY distance, cutoff) = 1
