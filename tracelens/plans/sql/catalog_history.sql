-- Every complete hourly snapshot as (snapshot_at, chute_id, name); the last listed entry of an id wins.
WITH s AS (
    SELECT snapshot_file, unnest(items) AS it, generate_subscripts(items, 1) AS pos
    FROM catalog_snapshots
    WHERE regexp_full_match(snapshot_file, 'chutes_[0-9]{2}[0-9]{2}T[0-9]{2}\.json')
),
e AS (
    SELECT make_timestamp(2025, CAST(substr(snapshot_file, 8, 2) AS INTEGER), CAST(substr(snapshot_file, 10, 2) AS INTEGER),
                          CAST(substr(snapshot_file, 13, 2) AS INTEGER), 0, 0) AS snapshot_at,
           it.chute_id AS chute_id, it.name AS name, pos
    FROM s WHERE it.chute_id <> '' AND it.name <> ''
)
SELECT snapshot_at, chute_id, arg_max(name, pos) AS name FROM e GROUP BY 1, 2
