-- Per sync run: lines fetched and unusable, users inserted, updated, unchanged.
-- include documents
, runs AS (SELECT * FROM (VALUES (TIMESTAMP '2025-07-01 00:00:00'), (TIMESTAMP '2025-10-01 00:00:00'), (TIMESTAMP '2026-01-01 00:00:00')) r(run_ts)),
seq AS (SELECT *, lag(canon) OVER (PARTITION BY uid ORDER BY snapshot_at) AS prev_canon,
               lag(snapshot_at) OVER (PARTITION BY uid ORDER BY snapshot_at) AS prev_at FROM winners)
SELECT r.run_ts,
       (SELECT count(*) FROM parsed p WHERE p.snapshot_at = r.run_ts) AS fetched,
       (SELECT count(*) FROM parsed p WHERE p.snapshot_at = r.run_ts AND NOT (p.is_object AND p.uid IS NOT NULL AND p.uid <> '')) AS unusable,
       (SELECT count(*) FROM seq s WHERE s.snapshot_at = r.run_ts AND s.prev_at IS NULL) AS inserted,
       (SELECT count(*) FROM seq s WHERE s.snapshot_at = r.run_ts AND s.prev_at IS NOT NULL AND s.prev_canon <> s.canon) AS updated,
       (SELECT count(*) FROM seq s WHERE s.snapshot_at = r.run_ts AND s.prev_at IS NOT NULL AND s.prev_canon = s.canon) AS unchanged
FROM runs r
