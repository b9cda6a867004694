-- Requests per UTC hour of day.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations)
SELECT CAST(hour((started_at AT TIME ZONE 'UTC')) AS INTEGER) AS "hour", count(*) AS requests FROM r GROUP BY 1
