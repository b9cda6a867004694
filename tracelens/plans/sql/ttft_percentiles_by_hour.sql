-- Per model and UTC hour of day, exact P50/P90/P99 of time to first token over distinct requests.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
v AS (SELECT chute_id, CAST(hour((started_at AT TIME ZONE 'UTC')) AS INTEGER) AS "hour", ttft FROM r
      WHERE ttft IS NOT NULL AND NOT isnan(ttft) AND started_at IS NOT NULL)
SELECT chute_id, "hour", count(*) AS requests, quantile_cont(ttft, 0.5) AS p50,
       quantile_cont(ttft, 0.9) AS p90, quantile_cont(ttft, 0.99) AS p99
FROM v GROUP BY 1, 2
