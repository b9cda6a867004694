-- Missing completion_tps filled from tokens and duration, with total_tokens where filled.
SELECT chute_id, "timestamp", input_tokens, output_tokens, ttft, duration,
       CASE WHEN fill THEN (input_tokens + output_tokens) / duration ELSE completion_tps END AS completion_tps,
       CASE WHEN fill THEN input_tokens + output_tokens END AS total_tokens
FROM (
    SELECT *, completion_tps IS NULL AND input_tokens IS NOT NULL AND output_tokens IS NOT NULL
              AND input_tokens <> -1 AND output_tokens <> -1 AND duration > 0 AS fill
    FROM day_requests
)
