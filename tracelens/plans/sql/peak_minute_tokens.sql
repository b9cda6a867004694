-- Per model, the largest one-minute total of prefill and decode tokens (earliest minute on ties).
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
d AS (
    SELECT chute_id, started_at, completed_at, input_tokens, output_tokens,
           CASE WHEN isnan(ttft) THEN NULL ELSE ttft END AS t,
           (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration,
           epoch_us(started_at) + CAST(round(CASE WHEN isnan(ttft) THEN NULL ELSE ttft END * 1e6) AS BIGINT) AS first_us
    FROM r
),
iv AS (
    SELECT chute_id, epoch_us(started_at) AS a, first_us AS b, input_tokens AS tokens
    FROM d WHERE t > 0 AND input_tokens IS NOT NULL
    UNION ALL
    SELECT chute_id, first_us, epoch_us(completed_at), output_tokens
    FROM d WHERE completed_at IS NOT NULL AND output_tokens IS NOT NULL AND t >= 0 AND t < duration
),
ex AS (
    SELECT chute_id, a, b, tokens,
           unnest(generate_series(a // 1000000, (b - 1) // 1000000)) AS s
    FROM iv WHERE b > a
),
m AS (
    SELECT chute_id, CAST(floor(s / 60) AS BIGINT) * 60 AS minute,
           sum(tokens * (least(b, (s + 1) * 1000000) - greatest(a, s * 1000000)) / (b - a)) AS total
    FROM ex GROUP BY 1, 2
),
ranked AS (
    SELECT chute_id, minute, total, row_number() OVER (PARTITION BY chute_id ORDER BY total DESC, minute) AS rk FROM m
)
SELECT chute_id, total AS peak, make_timestamp(minute * 1000000) AS peak_minute, total >= 1000 AS kept
FROM ranked WHERE rk = 1
