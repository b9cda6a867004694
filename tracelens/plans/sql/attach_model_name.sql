-- Each request with its catalog model name, else its id.
WITH catalog AS (
    SELECT u.item.chute_id AS chute_id, arg_max(u.item.name, u.pos) AS name
    FROM (SELECT items FROM catalog_snapshots WHERE snapshot_file LIKE '%.json'
          ORDER BY fetched_at DESC LIMIT 1) s,
         unnest(s.items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.chute_id IS NOT NULL AND u.item.chute_id <> ''
      AND u.item.name IS NOT NULL AND u.item.name <> ''
    GROUP BY 1
)
SELECT i.invocation_id, i.chute_id, coalesce(c.name, i.chute_id) AS model_name, i.function_name, i.user_id,
       i.started_at, i.completed_at, i.input_tokens, i.output_tokens, i.ttft
FROM invocations i LEFT JOIN catalog c USING (chute_id)
