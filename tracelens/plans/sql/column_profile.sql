-- Rows, distinct values, nulls and distinct ratio of the categorical columns.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations), catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
),
n AS (SELECT r.chute_id, r.function_name, r.user_id, coalesce(c.name, r.chute_id) AS model_name
      FROM r LEFT JOIN catalog c USING (chute_id)),
l AS (
    SELECT 'chute_id' AS column_name, chute_id AS value FROM n
    UNION ALL SELECT 'function_name', function_name FROM n
    UNION ALL SELECT 'user_id', user_id FROM n
    UNION ALL SELECT 'model_name', model_name FROM n
)
SELECT column_name, count(*) AS rows, count(DISTINCT value) AS "distinct",
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       coalesce(count(DISTINCT value) / nullif(count(*), 0), 0.0) AS ratio
FROM l GROUP BY 1
