-- Raw user table after syncing each export, as the stream does on arrival.
-- include documents
, raw_users_seq AS (
  SELECT *, lag(canon) OVER (PARTITION BY uid ORDER BY snapshot_at) AS prev_canon FROM winners
  WHERE snapshot_at IN (TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-10-01 00:00:00', TIMESTAMP '2026-01-01 00:00:00')),
raw_users_last AS (SELECT DISTINCT ON (uid) * FROM raw_users_seq ORDER BY uid, snapshot_at DESC),
raw_users AS (
  SELECT l.uid, l.first_name, l.last_name, l.occupation, l.state, md5(l.canon) AS record_hash,
         s.extracted_at, s.updated_at
  FROM raw_users_last l JOIN (
    SELECT uid, min(snapshot_at) AS extracted_at,
           max(CASE WHEN prev_canon IS NULL OR prev_canon <> canon THEN snapshot_at END) AS updated_at
    FROM raw_users_seq GROUP BY uid) s USING (uid))
SELECT uid, first_name, last_name, occupation, state, record_hash, extracted_at, updated_at FROM raw_users
