-- Per model and side, frequency and ECDF of token counts over rows with both counts.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
t AS (SELECT chute_id, input_tokens, output_tokens FROM r WHERE input_tokens IS NOT NULL AND output_tokens IS NOT NULL),
l AS (SELECT chute_id, 'input' AS side, input_tokens AS value FROM t
      UNION ALL SELECT chute_id, 'output', output_tokens FROM t),
c AS (SELECT chute_id, side, value, count(*) AS n FROM l GROUP BY 1, 2, 3)
SELECT chute_id, side, value, n,
       sum(n) OVER (PARTITION BY chute_id, side ORDER BY value) / sum(n) OVER (PARTITION BY chute_id, side) AS cdf,
       CAST(sum(n) OVER (PARTITION BY chute_id, side) AS BIGINT) AS samples
FROM c
