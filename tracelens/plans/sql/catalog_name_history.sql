-- Each model's name versions with validity intervals over consecutive complete snapshots.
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
),
h AS (SELECT snapshot_at, chute_id, arg_max(name, pos) AS name FROM e GROUP BY 1, 2),
snaps AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS idx
    FROM (SELECT DISTINCT make_timestamp(2025, CAST(substr(snapshot_file, 8, 2) AS INTEGER), CAST(substr(snapshot_file, 10, 2) AS INTEGER),
                                         CAST(substr(snapshot_file, 13, 2) AS INTEGER), 0, 0) AS snapshot_at
          FROM catalog_snapshots WHERE regexp_full_match(snapshot_file, 'chutes_[0-9]{2}[0-9]{2}T[0-9]{2}\.json'))
),
x AS (
    SELECT h.chute_id, h.name, snaps.idx, h.snapshot_at,
           lag(h.name) OVER w AS prev_name, lag(snaps.idx) OVER w AS prev_idx
    FROM h JOIN snaps USING (snapshot_at)
    WINDOW w AS (PARTITION BY h.chute_id ORDER BY snaps.idx)
),
starts AS (
    SELECT *, sum(CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1 OR prev_name <> name THEN 1 ELSE 0 END)
                  OVER (PARTITION BY chute_id ORDER BY idx) AS version
    FROM x
),
v AS (SELECT chute_id, version, any_value(name) AS name, min(snapshot_at) AS valid_from, max(idx) AS last_idx
      FROM starts GROUP BY 1, 2)
SELECT v.chute_id, v.name, v.valid_from, nxt.snapshot_at AS valid_to
FROM v LEFT JOIN snaps nxt ON nxt.idx = v.last_idx + 1
