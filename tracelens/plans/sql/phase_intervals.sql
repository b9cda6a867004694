-- Prefill [start, start + ttft) with input tokens and decode [start + ttft, end) with output tokens.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
d AS (
    SELECT invocation_id, chute_id, started_at, completed_at, input_tokens, output_tokens,
           CASE WHEN isnan(ttft) THEN NULL ELSE ttft END AS t,
           (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration,
           epoch_us(started_at) + CAST(round(CASE WHEN isnan(ttft) THEN NULL ELSE ttft END * 1e6) AS BIGINT) AS first_us
    FROM r
)
SELECT invocation_id, chute_id, 'prefill' AS phase, started_at AS start_at, make_timestamp(first_us) AS end_at,
       input_tokens AS tokens, input_tokens / t AS rate
FROM d WHERE t > 0 AND input_tokens IS NOT NULL
UNION ALL
SELECT invocation_id, chute_id, 'decode', make_timestamp(first_us), completed_at,
       output_tokens, output_tokens / (duration - t)
FROM d WHERE completed_at IS NOT NULL AND output_tokens IS NOT NULL AND t >= 0 AND t < duration
