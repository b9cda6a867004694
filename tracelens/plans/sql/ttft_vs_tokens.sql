-- Per model, (input tokens, ttft) points after trimming tokens, then ttft, at their P99.9.
WITH catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
),
r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
v AS (SELECT invocation_id, chute_id, input_tokens, ttft FROM r
      WHERE ttft IS NOT NULL AND NOT isnan(ttft) AND input_tokens IS NOT NULL),
m AS (SELECT chute_id, quantile_cont(input_tokens, 0.999) AS thr FROM v GROUP BY 1 HAVING count(*) >= 1000),
a AS (SELECT v.* FROM v JOIN m USING (chute_id) WHERE v.input_tokens <= m.thr),
m2 AS (SELECT chute_id, quantile_cont(ttft, 0.999) AS thr FROM a GROUP BY 1),
b AS (SELECT a.* FROM a JOIN m2 USING (chute_id) WHERE a.ttft <= m2.thr)
SELECT b.invocation_id, b.chute_id, coalesce(c.name, b.chute_id) AS model_name, b.input_tokens, b.ttft,
       count(*) OVER (PARTITION BY b.chute_id) AS n,
       avg(b.input_tokens) OVER (PARTITION BY b.chute_id) AS mean_tokens,
       stddev_samp(b.input_tokens) OVER (PARTITION BY b.chute_id) AS std_tokens
FROM b LEFT JOIN catalog c USING (chute_id)
