-- Users ranked by requests and by distinct models, largest first.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
a AS (SELECT 'requests' AS measure, user_id, count(*) AS value FROM r WHERE user_id <> '' GROUP BY 2),
b AS (SELECT 'models' AS measure, user_id, count(DISTINCT chute_id) AS value FROM r WHERE user_id <> '' GROUP BY 2),
u AS (SELECT * FROM a UNION ALL SELECT * FROM b)
SELECT measure, user_id, value, row_number() OVER (PARTITION BY measure ORDER BY value DESC, user_id) AS rank FROM u
