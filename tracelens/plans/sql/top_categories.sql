-- Top ten values of endpoint, model name and user, with an Other row and shares.
WITH catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
),
r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
n AS (SELECT r.function_name, coalesce(c.name, r.chute_id) AS model_name, r.user_id
      FROM r LEFT JOIN catalog c USING (chute_id)),
l AS (
    SELECT 'function_name' AS column_name, function_name AS value FROM n
    UNION ALL SELECT 'model_name', model_name FROM n
    UNION ALL SELECT 'user_id', user_id FROM n
),
c AS (SELECT column_name, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
keep AS (SELECT column_name FROM c GROUP BY 1 HAVING column_name <> 'model_name' OR count(*) > 1),
k AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.column_name ORDER BY cnt DESC, value) AS rk,
           sum(cnt) OVER (PARTITION BY c.column_name) AS total
    FROM c JOIN keep USING (column_name)
),
top AS (SELECT column_name, CAST(rk AS INTEGER) AS rank, value, cnt AS "count", cnt / total AS share FROM k WHERE rk <= 10),
other AS (SELECT column_name, 11 AS rank, 'Other' AS value, sum(cnt) AS "count", sum(cnt) / any_value(total) AS share
          FROM k WHERE rk > 10 GROUP BY 1)
SELECT * FROM top UNION ALL SELECT column_name, CAST(rank AS INTEGER), value, CAST("count" AS BIGINT), share FROM other
