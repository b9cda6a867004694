-- Tokens per model, phase and whole second, each interval spread evenly over its length.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
d AS (
    SELECT chute_id, started_at, completed_at, input_tokens, output_tokens,
           CASE WHEN isnan(ttft) THEN NULL ELSE ttft END AS t,
           (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration,
           epoch_us(started_at) + CAST(round(CASE WHEN isnan(ttft) THEN NULL ELSE ttft END * 1e6) AS BIGINT) AS first_us
    FROM r
),
iv AS (
    SELECT chute_id, 'prefill' AS phase, epoch_us(started_at) AS a, first_us AS b, input_tokens AS tokens
    FROM d WHERE t > 0 AND input_tokens IS NOT NULL
    UNION ALL
    SELECT chute_id, 'decode', first_us, epoch_us(completed_at), output_tokens
    FROM d WHERE completed_at IS NOT NULL AND output_tokens IS NOT NULL AND t >= 0 AND t < duration
),
ex AS (
    SELECT chute_id, phase, a, b, tokens,
           unnest(generate_series(a // 1000000, (b - 1) // 1000000)) AS s
    FROM iv WHERE b > a
)
SELECT chute_id, phase, make_timestamp(s * 1000000) AS "second",
       sum(tokens * (least(b, (s + 1) * 1000000) - greatest(a, s * 1000000)) / (b - a)) AS tokens
FROM ex GROUP BY 1, 2, 3
