-- Per model: requests, independent token sums and distinct non-empty users.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations), catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
)
SELECT r.chute_id, coalesce(c.name, r.chute_id) AS model_name, count(*) AS requests,
       CAST(coalesce(sum(r.input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(r.output_tokens), 0) AS BIGINT) AS output_tokens,
       count(DISTINCT CASE WHEN r.user_id <> '' THEN r.user_id END) AS users
FROM r LEFT JOIN catalog c USING (chute_id)
GROUP BY r.chute_id, c.name
