-- Request-count size tier of each model and each non-empty user.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
e AS (
    SELECT 'model' AS kind, chute_id AS entity, count(*) AS requests FROM r GROUP BY 2
    UNION ALL
    SELECT 'user', user_id, count(*) FROM r WHERE user_id <> '' GROUP BY 2
)
SELECT kind, entity, requests,
       CASE WHEN requests < 1000 THEN '1k' WHEN requests < 10000 THEN '10k'
            WHEN requests < 100000 THEN '100k' WHEN requests < 1000000 THEN '1000k' ELSE 'large' END AS tier
FROM e
