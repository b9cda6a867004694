-- Time per output token of each streamed request that has it.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
d AS (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration FROM r)
SELECT * FROM (
    SELECT invocation_id, chute_id, started_at, ttft, duration, output_tokens,
           (duration - ttft) / (output_tokens - 1) AS tpot
    FROM d WHERE ttft > 0 AND NOT isnan(ttft) AND output_tokens > 1 AND duration IS NOT NULL
) WHERE tpot > 0
