-- Raw users, without the personal data of those that the newest export lacks.
-- include documents
-- include models
, seen AS (SELECT uid, max(snapshot_at) AS last FROM usable GROUP BY uid),
away AS (
  SELECT uid, (SELECT min(snapshot_at) FROM user_docs WHERE snapshot_at > last) AS departed_at FROM seen
  WHERE last < TIMESTAMP '2026-01-01 00:00:00'
    AND EXISTS (SELECT 1 FROM usable WHERE snapshot_at = TIMESTAMP '2026-01-01 00:00:00'))
SELECT r.uid, CASE WHEN departed_at IS NULL THEN first_name END AS first_name, CASE WHEN departed_at IS NULL THEN last_name END AS last_name,
       CASE WHEN departed_at IS NULL THEN occupation END AS occupation, CASE WHEN departed_at IS NULL THEN state END AS state,
       CASE WHEN departed_at IS NULL THEN record_hash END AS record_hash, extracted_at, updated_at, departed_at
FROM raw_users r LEFT JOIN away USING (uid)
