-- One row per request with its duration and the first validation problem, if any.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations)
SELECT invocation_id, chute_id, function_name, CASE WHEN user_id = '' THEN NULL ELSE user_id END AS user_id,
       started_at, completed_at, input_tokens, output_tokens,
       CASE WHEN isnan(ttft) THEN NULL ELSE ttft END AS ttft,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration,
       CASE WHEN completed_at IS NULL THEN 'no_completion'
            WHEN completed_at < started_at THEN 'negative_duration'
            WHEN input_tokens IS NULL OR output_tokens IS NULL THEN 'missing_tokens'
            WHEN input_tokens = -1 OR output_tokens = -1 THEN 'negative_tokens'
            WHEN isnan(ttft) OR ttft < 0 THEN 'bad_ttft'
       END AS problem
FROM r
