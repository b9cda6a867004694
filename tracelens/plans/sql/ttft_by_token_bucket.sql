-- Per model with at least 1000 valid rows, TTFT by 1000-token input bucket after trimming at P99.9.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
v AS (SELECT chute_id, input_tokens, ttft FROM r
      WHERE ttft IS NOT NULL AND NOT isnan(ttft) AND input_tokens IS NOT NULL),
m AS (SELECT chute_id, quantile_cont(ttft, 0.999) AS thr FROM v GROUP BY 1 HAVING count(*) >= 1000),
k AS (SELECT v.chute_id, CAST(floor(v.input_tokens / 1000) AS BIGINT) AS bucket, v.ttft
      FROM v JOIN m USING (chute_id) WHERE v.ttft <= m.thr)
SELECT chute_id, bucket, count(*) AS "count", avg(ttft) AS mean, quantile_cont(ttft, 0.5) AS median,
       stddev_samp(ttft) AS std
FROM k GROUP BY 1, 2
