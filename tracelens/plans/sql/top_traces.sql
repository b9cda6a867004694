-- The 20 models and the 20 non-empty users with the most requests, ties by id.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
e AS (
    SELECT 'model' AS "by", chute_id AS entity, count(*) AS requests FROM r GROUP BY 2
    UNION ALL
    SELECT 'user', user_id, count(*) FROM r WHERE user_id <> '' GROUP BY 2
),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY "by" ORDER BY requests DESC, entity) AS INTEGER) AS rank FROM e)
SELECT "by", entity, rank, requests FROM k WHERE rank <= 20
