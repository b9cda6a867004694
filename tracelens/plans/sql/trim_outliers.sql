-- Per model, ttft values at or below the model's interpolated 99.9th percentile.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
v AS (SELECT invocation_id, chute_id, ttft AS value FROM r WHERE ttft IS NOT NULL AND NOT isnan(ttft)),
t AS (SELECT chute_id, quantile_cont(value, 0.999) AS threshold FROM v GROUP BY 1)
SELECT invocation_id, chute_id, value, threshold FROM v JOIN t USING (chute_id) WHERE value <= threshold
