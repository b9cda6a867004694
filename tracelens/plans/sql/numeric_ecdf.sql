-- ECDF of token counts, ttft and duration over the whole trace.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
l AS (
    SELECT 'input_tokens' AS column_name, CAST(input_tokens AS DOUBLE) AS value FROM r
    UNION ALL SELECT 'output_tokens', CAST(output_tokens AS DOUBLE) FROM r
    UNION ALL SELECT 'ttft', CASE WHEN isnan(ttft) THEN NULL ELSE ttft END FROM r
    UNION ALL SELECT 'duration', (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 FROM r
),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(sum(n) OVER (PARTITION BY column_name ORDER BY value) AS BIGINT) AS n_le,
       sum(n) OVER (PARTITION BY column_name ORDER BY value) / sum(n) OVER (PARTITION BY column_name) AS cdf
FROM c
