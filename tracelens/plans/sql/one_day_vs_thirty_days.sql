WITH requests AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
both_traces AS (
    SELECT chute_id, 1 AS day, input_tokens, output_tokens, ttft FROM day_requests
    UNION ALL
    SELECT chute_id, 0, input_tokens, output_tokens, ttft FROM requests
),
long AS (
    SELECT chute_id, day, 'input_tokens' AS metric, input_tokens::DOUBLE AS v FROM both_traces
    UNION ALL SELECT chute_id, day, 'output_tokens', output_tokens FROM both_traces
    UNION ALL SELECT chute_id, day, 'ttft', ttft FROM both_traces WHERE NOT ISNAN(ttft)
),
counts AS (SELECT chute_id, metric, v, SUM(day) AS d, SUM(1 - day) AS m FROM long WHERE v >= 0 GROUP BY ALL),
running AS (
    SELECT chute_id, metric,
        SUM(d) OVER (PARTITION BY chute_id, metric ORDER BY v) AS d_le, SUM(m) OVER (PARTITION BY chute_id, metric ORDER BY v) AS m_le,
        SUM(d) OVER (PARTITION BY chute_id, metric) AS d_all, SUM(m) OVER (PARTITION BY chute_id, metric) AS m_all
    FROM counts
)
SELECT chute_id, metric, d_all::BIGINT AS day_values, m_all::BIGINT AS month_values, MAX(ABS(d_le / d_all - m_le / m_all)) AS distance
FROM running
WHERE d_all > 0 AND m_all > 0
GROUP BY ALL
