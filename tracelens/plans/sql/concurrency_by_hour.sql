-- Per model and hour, mean and peak requests in flight. The peak is reached at a start or at the hour's start.
WITH r AS (
    SELECT chute_id, epoch_us(started_at) AS a, epoch_us(completed_at) AS b
    FROM (SELECT DISTINCT ON (invocation_id) * FROM invocations) WHERE completed_at > started_at
),
h AS (SELECT chute_id, a, b, unnest(generate_series(a // 3600000000, (b - 1) // 3600000000)) * 3600000000 AS h0 FROM r),
m AS (
    SELECT chute_id, h0, sum(least(b, h0 + 3600000000) - greatest(a, h0)) / 3600000000 AS mean_in_flight FROM h GROUP BY 1, 2
),
t AS (SELECT DISTINCT chute_id, h0, greatest(a, h0) AS t FROM h UNION SELECT DISTINCT chute_id, h0, h0 FROM h),
lv AS (SELECT t.chute_id, t.h0, t.t, count(*) FILTER (WHERE h.a <= t.t AND t.t < h.b) AS n FROM t JOIN h USING (chute_id, h0) GROUP BY 1, 2, 3),
pk AS (SELECT *, row_number() OVER (PARTITION BY chute_id, h0 ORDER BY n DESC, t) AS rk FROM lv)
SELECT m.chute_id, make_timestamp(m.h0) AS hour_start, mean_in_flight, n AS peak_in_flight, make_timestamp(t) AS peak_at
FROM m JOIN pk ON m.chute_id = pk.chute_id AND m.h0 = pk.h0 AND rk = 1
