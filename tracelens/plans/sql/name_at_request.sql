WITH listed AS (
    SELECT snapshot_file, UNNEST(items) AS item, UNNEST(RANGE(LEN(items))) AS pos
    FROM catalog_snapshots
    WHERE REGEXP_FULL_MATCH(snapshot_file, 'chutes_\d{4}T\d{2}\.json')
),
history AS (
    SELECT STRPTIME('2025' || snapshot_file[8:14], '%Y%m%dT%H') AS snapshot_at, item.chute_id AS chute_id, ARG_MAX(item.name, pos) AS name
    FROM listed
    WHERE item.chute_id <> '' AND item.name <> ''
    GROUP BY ALL
),
earliest AS (SELECT chute_id, MIN(snapshot_at) AS snapshot_at, ARG_MIN(name, snapshot_at) AS name FROM history GROUP BY chute_id),
requests AS (SELECT DISTINCT invocation_id, chute_id, started_at FROM invocations)
SELECT r.invocation_id, r.chute_id, r.started_at,
    COALESCE(h.name, e.name, r.chute_id) AS model_name,
    COALESCE(h.snapshot_at, e.snapshot_at) AS named_at
FROM requests r
ASOF LEFT JOIN history h ON r.chute_id = h.chute_id AND r.started_at >= h.snapshot_at
LEFT JOIN earliest e ON r.chute_id = e.chute_id
