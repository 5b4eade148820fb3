-- Insert, update or unchanged for users of the newest export.
-- include documents
, stored_seq AS (
  SELECT *, lag(canon) OVER (PARTITION BY uid ORDER BY snapshot_at) AS prev_canon FROM winners
  WHERE snapshot_at IN (TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-10-01 00:00:00')),
stored_last AS (SELECT DISTINCT ON (uid) * FROM stored_seq ORDER BY uid, snapshot_at DESC),
stored AS (
  SELECT l.uid, l.first_name, l.last_name, l.occupation, l.state, md5(l.canon) AS record_hash,
         s.extracted_at, s.updated_at
  FROM stored_last l JOIN (
    SELECT uid, min(snapshot_at) AS extracted_at,
           max(CASE WHEN prev_canon IS NULL OR prev_canon <> canon THEN snapshot_at END) AS updated_at
    FROM stored_seq GROUP BY uid) s USING (uid))
SELECT w.uid, CASE WHEN s.uid IS NULL THEN 'insert' WHEN s.record_hash IS DISTINCT FROM md5(w.canon) THEN 'update' ELSE 'unchanged' END AS change
FROM winners w LEFT JOIN stored s USING (uid) WHERE w.snapshot_at = TIMESTAMP '2026-01-01 00:00:00'
