-- Each request's duration in seconds; repeats kept, invocation_id dropped.
SELECT chute_id, function_name, user_id, started_at, completed_at, input_tokens, output_tokens, ttft,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration
FROM invocations
