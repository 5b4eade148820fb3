-- The raw transaction table in line with its source; rows that already agree keep their extraction time.
WITH raw AS (
-- include sync_transactions_incremental
),
source AS (
  SELECT DISTINCT ON (txn_id) * FROM txn_history
  WHERE committed_at <= TIMESTAMP '2026-01-02 00:00:00' ORDER BY txn_id, committed_at DESC)
SELECT s.txn_id, s.plan_id, s.amount, s.currency, s.side, s.rate, s.txn_timestamp, s.updated_at, s.deleted_at,
       CASE WHEN r.txn_id IS NOT NULL AND (s.plan_id, s.amount, s.currency, s.side, s.rate, s.txn_timestamp, s.updated_at, s.deleted_at)
                 IS NOT DISTINCT FROM (r.plan_id, r.amount, r.currency, r.side, r.rate, r.txn_timestamp, r.updated_at, r.deleted_at)
            THEN r.extracted_at ELSE TIMESTAMP '2026-01-02 00:00:00' END AS extracted_at
FROM source s LEFT JOIN raw r ON r.txn_id = s.txn_id
