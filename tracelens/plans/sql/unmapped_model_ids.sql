-- Model ids the catalog cannot name, with their request counts and share of all rows.
WITH catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
),
m AS (SELECT chute_id, count(*) AS requests FROM invocations GROUP BY 1)
SELECT chute_id, requests, requests / total AS share
FROM (SELECT m.*, c.name, sum(m.requests) OVER () AS total FROM m LEFT JOIN catalog c USING (chute_id))
WHERE name IS NULL OR name = chute_id
