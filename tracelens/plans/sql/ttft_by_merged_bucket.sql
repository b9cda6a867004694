-- Per model, TTFT over 1000-token input buckets merged greedily until each group holds 100 rows.
WITH RECURSIVE
r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
v AS (SELECT chute_id, input_tokens, ttft FROM r
      WHERE ttft IS NOT NULL AND NOT isnan(ttft) AND input_tokens IS NOT NULL),
m AS (SELECT chute_id, quantile_cont(ttft, 0.999) AS thr FROM v GROUP BY 1 HAVING count(*) >= 1000),
k AS (SELECT v.chute_id, CAST(floor(v.input_tokens / 1000) AS BIGINT) AS bucket, v.ttft
      FROM v JOIN m USING (chute_id) WHERE v.ttft <= m.thr),
b AS (SELECT chute_id, bucket, count(*) AS n,
             row_number() OVER (PARTITION BY chute_id ORDER BY bucket) AS rn
      FROM k GROUP BY 1, 2),
walk AS (
    SELECT chute_id, rn, bucket, 0 AS grp,
           CASE WHEN n >= 100 THEN 1 ELSE 0 END AS g_after,
           CASE WHEN n >= 100 THEN 0 ELSE n END AS t_after
    FROM b WHERE rn = 1
    UNION ALL
    SELECT b.chute_id, b.rn, b.bucket, w.g_after AS grp,
           CASE WHEN w.t_after + b.n >= 100 THEN w.g_after + 1 ELSE w.g_after END,
           CASE WHEN w.t_after + b.n >= 100 THEN 0 ELSE w.t_after + b.n END
    FROM walk w JOIN b ON b.chute_id = w.chute_id AND b.rn = w.rn + 1
),
closed AS (SELECT chute_id, arg_max(g_after, rn) AS groups_closed FROM walk GROUP BY 1),
assign AS (SELECT w.chute_id, w.bucket, least(w.grp, greatest(c.groups_closed - 1, 0)) AS grp
           FROM walk w JOIN closed c USING (chute_id)),
lab AS (SELECT chute_id, grp, CAST(min(bucket) AS VARCHAR) || 'K-' || CAST(max(bucket) + 1 AS VARCHAR) || 'K' AS label
        FROM assign GROUP BY 1, 2),
x AS (SELECT k.chute_id, lab.label, k.ttft FROM k JOIN assign USING (chute_id, bucket) JOIN lab USING (chute_id, grp)),
q AS (
    SELECT chute_id, label, count(*) AS "count", avg(ttft) AS mean, quantile_cont(ttft, 0.5) AS median,
           stddev_pop(ttft) AS std, quantile_cont(ttft, 0.25) AS q1, quantile_cont(ttft, 0.75) AS q3,
           quantile_cont(ttft, 0.1) AS p10, quantile_cont(ttft, 0.9) AS p90
    FROM x GROUP BY 1, 2
)
SELECT q.chute_id, q.label, any_value(q."count") AS "count", any_value(q.mean) AS mean, any_value(q.median) AS median,
       any_value(q.std) AS std, any_value(q.q1) AS q1, any_value(q.q3) AS q3, any_value(q.p10) AS p10, any_value(q.p90) AS p90,
       least(any_value(q.q1), min(x.ttft) FILTER (WHERE x.ttft >= q.p10)) AS whisker_lo,
       greatest(any_value(q.q3), max(x.ttft) FILTER (WHERE x.ttft <= q.p90)) AS whisker_hi
FROM q JOIN x USING (chute_id, label) GROUP BY q.chute_id, q.label
