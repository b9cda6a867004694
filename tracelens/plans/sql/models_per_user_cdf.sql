-- Users in ascending (models, user_id) order with cdf = i / (n - 1).
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
u AS (SELECT user_id, count(DISTINCT chute_id) AS models FROM r WHERE user_id <> '' GROUP BY 1)
SELECT user_id, models,
       CASE WHEN count(*) OVER () > 1
            THEN (row_number() OVER (ORDER BY models, user_id) - 1) / (count(*) OVER () - 1) END AS cdf
FROM u
