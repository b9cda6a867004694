-- Per model, ranges and medians of {tpot, ttft} against {request rate, token rate} under moving load.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
d AS (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration FROM r),
t AS (
    SELECT * FROM (
        SELECT invocation_id, chute_id, started_at, ttft, input_tokens + output_tokens AS tok,
               (duration - ttft) / (output_tokens - 1) AS tpot
        FROM d WHERE ttft > 0 AND NOT isnan(ttft) AND output_tokens > 1 AND duration IS NOT NULL
    ) WHERE tpot > 0
),
q AS (SELECT chute_id FROM t GROUP BY 1 HAVING count(*) >= 1000),
w AS (
    SELECT t.*, row_number() OVER o - 1 AS i,
           lag(started_at, 100) OVER o AS start_k,
           sum(tok) OVER (o ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS tok_sum,
           count(tok) OVER (o ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS tok_n
    FROM t JOIN q USING (chute_id)
    WINDOW o AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
m AS (
    SELECT chute_id, ttft, tpot,
           100 / greatest((epoch_us(started_at) - epoch_us(start_k)) / 1e6, 0.001) AS request_rate,
           CASE WHEN tok_n = 100 THEN tok_sum / greatest((epoch_us(started_at) - epoch_us(start_k)) / 1e6, 0.001) END AS token_rate
    FROM w WHERE i >= 100
),
l AS (
    SELECT chute_id, 'tpot' AS latency, 'request_rate' AS load, tpot AS lat, request_rate AS ld FROM m
    UNION ALL SELECT chute_id, 'tpot', 'token_rate', tpot, token_rate FROM m
    UNION ALL SELECT chute_id, 'ttft', 'request_rate', ttft, request_rate FROM m
    UNION ALL SELECT chute_id, 'ttft', 'token_rate', ttft, token_rate FROM m
)
SELECT chute_id, latency, load, count(*) AS n,
       min(lat) AS latency_min, max(lat) AS latency_max, quantile_cont(lat, 0.5) AS latency_median,
       min(ld) AS load_min, max(ld) AS load_max, quantile_cont(ld, 0.5) AS load_median
FROM l WHERE lat IS NOT NULL AND ld IS NOT NULL GROUP BY 1, 2, 3
