-- Users present in an export and absent from the next one.
-- include documents
, exports AS (SELECT * FROM (VALUES (TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-10-01 00:00:00'), (TIMESTAMP '2025-10-01 00:00:00', TIMESTAMP '2026-01-01 00:00:00')) e(last_seen, missing_at))
SELECT w.uid, e.last_seen, e.missing_at,
       EXISTS (SELECT 1 FROM winners x WHERE x.uid = w.uid AND x.snapshot_at > e.missing_at) AS returns
FROM winners w JOIN exports e ON w.snapshot_at = e.last_seen
WHERE NOT EXISTS (SELECT 1 FROM winners n WHERE n.uid = w.uid AND n.snapshot_at = e.missing_at)
