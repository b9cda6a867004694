-- Per model, ECDF of output / input tokens over rows with both counts and input > 0.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
t AS (SELECT chute_id, output_tokens / input_tokens AS ratio FROM r
      WHERE input_tokens IS NOT NULL AND output_tokens IS NOT NULL AND input_tokens > 0),
c AS (SELECT chute_id, ratio, count(*) AS n FROM t GROUP BY 1, 2)
SELECT chute_id, ratio, n,
       sum(n) OVER (PARTITION BY chute_id ORDER BY ratio) / sum(n) OVER (PARTITION BY chute_id) AS cdf,
       CAST(sum(n) OVER (PARTITION BY chute_id) AS BIGINT) AS samples
FROM c
