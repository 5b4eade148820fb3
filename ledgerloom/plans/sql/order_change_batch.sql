-- Change batch after the previous run, numbered by change stamp then id.
WITH txn AS (
  SELECT DISTINCT ON (txn_id) * FROM txn_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY txn_id, committed_at DESC)
SELECT txn_id, updated_at, deleted_at,
       row_number() OVER (ORDER BY coalesce(updated_at, deleted_at), txn_id) AS position
FROM txn
WHERE updated_at > TIMESTAMP '2025-10-01 00:00:00' OR deleted_at > TIMESTAMP '2025-10-01 00:00:00'
