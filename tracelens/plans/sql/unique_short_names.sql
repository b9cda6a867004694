-- A unique short label per catalog model: the name after its last '/', numbered among equals.
WITH catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
),
b AS (SELECT chute_id, name, string_split(name, '/')[-1] AS base FROM catalog),
n AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY chute_id) AS rn FROM b),
g AS (SELECT *, CASE WHEN rn = 1 THEN base ELSE base || '-' || rn END AS label0 FROM n),
c AS (SELECT *, count(*) OVER (PARTITION BY label0) AS same FROM g)
SELECT chute_id, name, CASE WHEN rn > 1 AND same > 1 THEN label0 || '-' || chute_id ELSE label0 END AS label
FROM c
