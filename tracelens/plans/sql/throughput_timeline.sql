-- Per busy model, prefill and decode tokens for each timeline second of 2025-03-15 12:00 to 12:10.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
d AS (
    SELECT chute_id, started_at, completed_at, input_tokens, output_tokens,
           CASE WHEN isnan(ttft) THEN NULL ELSE ttft END AS t,
           (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration,
           epoch_us(started_at) + CAST(round(CASE WHEN isnan(ttft) THEN NULL ELSE ttft END * 1e6) AS BIGINT) AS first_us
    FROM r
),
iv AS (
    SELECT * FROM (
        SELECT chute_id, 'prefill' AS phase, epoch_us(started_at) AS a, first_us AS b, input_tokens AS tokens
        FROM d WHERE t > 0 AND input_tokens IS NOT NULL
        UNION ALL
        SELECT chute_id, 'decode', first_us, epoch_us(completed_at), output_tokens
        FROM d WHERE completed_at IS NOT NULL AND output_tokens IS NOT NULL AND t >= 0 AND t < duration
    ) WHERE b > a
),
ex AS (
    SELECT chute_id, phase, a, b, tokens,
           unnest(generate_series(a // 1000000, (b - 1) // 1000000)) AS s
    FROM iv
),
per_s AS (
    SELECT chute_id, phase, s, sum(tokens * (least(b, (s + 1) * 1000000) - greatest(a, s * 1000000)) / (b - a)) AS tok
    FROM ex GROUP BY 1, 2, 3
),
per_min AS (SELECT chute_id, CAST(floor(s / 60) AS BIGINT) AS m, sum(tok) AS total FROM per_s GROUP BY 1, 2),
busy AS (SELECT chute_id FROM per_min GROUP BY 1 HAVING max(total) >= 1000),
ranges AS (
    SELECT chute_id, phase, min(a) // 1000000 AS lo, (max(b) - 1) // 1000000 + 1 AS hi
    FROM iv JOIN busy USING (chute_id) GROUP BY 1, 2
),
bounds AS (SELECT epoch(TIMESTAMP '2025-03-15 12:00:00')::BIGINT AS lo, epoch(TIMESTAMP '2025-03-15 12:10:00')::BIGINT AS hi),
secs AS (
    SELECT DISTINCT chute_id, s AS ts FROM (
        SELECT chute_id, unnest(generate_series(greatest(ranges.lo, bounds.lo), least(ranges.hi, bounds.hi) - 1)) AS s
        FROM ranges, bounds WHERE greatest(ranges.lo, bounds.lo) < least(ranges.hi, bounds.hi)
    )
),
v AS (
    SELECT chute_id, s AS ts,
           sum(tok) FILTER (WHERE phase = 'prefill') AS prefill,
           sum(tok) FILTER (WHERE phase = 'decode') AS decode
    FROM per_s GROUP BY 1, 2
)
SELECT secs.chute_id, secs.ts, coalesce(v.prefill, 0.0) AS prefill, coalesce(v.decode, 0.0) AS decode,
       make_timestamp(secs.ts * 1000000) AS "timestamp",
       CAST(hour(make_timestamp(secs.ts * 1000000)) AS INTEGER) AS "hour",
       CAST(make_timestamp(secs.ts * 1000000) AS DATE) AS "date"
FROM secs LEFT JOIN v USING (chute_id, ts)
