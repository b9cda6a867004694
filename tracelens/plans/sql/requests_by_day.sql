-- Requests per date of each trace, or per minute of the hour when it covers one date.
WITH inv AS (SELECT 'invocations' AS trace, ts FROM (
                 SELECT DISTINCT ON (invocation_id) started_at AS ts FROM invocations)
             WHERE ts IS NOT NULL),
day AS (SELECT 'day_requests' AS trace, "timestamp" AS ts FROM day_requests WHERE "timestamp" IS NOT NULL),
a AS (SELECT * FROM inv UNION ALL SELECT * FROM day),
s AS (SELECT trace, count(DISTINCT CAST((ts AT TIME ZONE 'UTC') AS DATE)) AS dates FROM a GROUP BY 1)
SELECT a.trace,
       CASE WHEN s.dates > 1 THEN 'date' ELSE 'minute' END AS unit,
       CASE WHEN s.dates > 1 THEN CAST(CAST((ts AT TIME ZONE 'UTC') AS DATE) AS VARCHAR)
            ELSE CAST(minute((ts AT TIME ZONE 'UTC')) AS VARCHAR) END AS bucket,
       count(*) AS requests
FROM a JOIN s USING (trace)
GROUP BY 1, 2, 3
