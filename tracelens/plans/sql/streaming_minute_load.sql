-- Final per-model, per-minute requests and token sums of the streamed trace, late rows included.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations)
SELECT chute_id, date_trunc('minute', (started_at AT TIME ZONE 'UTC')) AS minute, count(*) AS requests,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens
FROM r GROUP BY 1, 2
