-- Distribution summary of token counts, ttft and duration over the whole trace.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
l AS (
    SELECT 'input_tokens' AS column_name, CAST(input_tokens AS DOUBLE) AS value FROM r
    UNION ALL SELECT 'output_tokens', CAST(output_tokens AS DOUBLE) FROM r
    UNION ALL SELECT 'ttft', CASE WHEN isnan(ttft) THEN NULL ELSE ttft END FROM r
    UNION ALL SELECT 'duration', (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 FROM r
)
SELECT column_name, count(value) AS count, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_pop(value) AS std, min(value) AS "min", max(value) AS "max",
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
FROM l GROUP BY 1
