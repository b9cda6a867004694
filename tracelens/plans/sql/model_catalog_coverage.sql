-- Per complete hourly snapshot, the share of requests whose model it names.
WITH s AS (
    SELECT strptime('2025' || regexp_extract(snapshot_file, '^chutes_(\d{4}T\d{2})\.json$', 1), '%Y%m%dT%H') AS snapshot_at, items
    FROM catalog_snapshots WHERE regexp_matches(snapshot_file, '^chutes_\d{4}T\d{2}\.json$')
),
n AS (
    SELECT DISTINCT snapshot_at, e.chute_id
    FROM (SELECT snapshot_at, unnest(items) AS e FROM s) WHERE e.chute_id <> '' AND e.name <> ''
),
r AS (SELECT chute_id, count(DISTINCT invocation_id) AS c FROM invocations GROUP BY 1),
t AS (SELECT coalesce(sum(c), 0) AS requests FROM r),
k AS (SELECT snapshot_at, sum(c) AS named FROM n JOIN r USING (chute_id) GROUP BY 1)
SELECT DISTINCT s.snapshot_at, requests, coalesce(named, 0) AS named_requests, coalesce(named, 0) / nullif(requests, 0) AS share
FROM s CROSS JOIN t LEFT JOIN k ON s.snapshot_at = k.snapshot_at
