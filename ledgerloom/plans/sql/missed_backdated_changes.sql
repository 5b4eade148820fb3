-- Source transactions (with a stamp) that the incremental sync left absent or stale.
WITH raw AS (
  WITH w0 AS (
    SELECT coalesce(max(last_extracted_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS w
    FROM cdc_metadata WHERE source_name = 'postgres_savingstransaction'),
  runs AS (SELECT * FROM (VALUES (1, TIMESTAMP '2025-07-01 00:00:00'), (2, TIMESTAMP '2025-10-01 00:00:00'),
                                  (3, TIMESTAMP '2026-01-01 00:00:00')) r(k, ts)),
  marks AS (SELECT k, ts, coalesce(lag(ts) OVER (ORDER BY k), (SELECT w FROM w0)) AS since FROM runs),
  src AS (
    SELECT DISTINCT ON (m.k, h.txn_id) m.k, m.ts AS run_ts, m.since, h.*
    FROM marks m JOIN txn_history h ON h.committed_at <= m.ts
    ORDER BY m.k, h.txn_id, h.committed_at DESC),
  extracted AS (SELECT * FROM src WHERE updated_at > since OR deleted_at > since)
  SELECT txn_id, plan_id, amount, currency, side, rate, txn_timestamp, updated_at, deleted_at, run_ts AS extracted_at
  FROM (SELECT DISTINCT ON (txn_id) * FROM extracted ORDER BY txn_id, k DESC)
),
src AS (
  SELECT * FROM (SELECT DISTINCT ON (txn_id) * FROM txn_history
                 WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY txn_id, committed_at DESC)
  WHERE updated_at IS NOT NULL OR deleted_at IS NOT NULL)
SELECT s.txn_id, CASE WHEN r.txn_id IS NULL THEN 'missing' ELSE 'stale' END AS status
FROM src s LEFT JOIN raw r ON r.txn_id = s.txn_id
WHERE r.txn_id IS NULL
   OR s.plan_id IS DISTINCT FROM r.plan_id OR s.amount IS DISTINCT FROM r.amount
   OR s.currency IS DISTINCT FROM r.currency OR s.side IS DISTINCT FROM r.side OR s.rate IS DISTINCT FROM r.rate
   OR s.txn_timestamp IS DISTINCT FROM r.txn_timestamp OR s.updated_at IS DISTINCT FROM r.updated_at
   OR s.deleted_at IS DISTINCT FROM r.deleted_at
