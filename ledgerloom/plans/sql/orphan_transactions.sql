-- Transactions of the source as of the last run whose plan id matches no plan of the plan source.
WITH txn AS (
  SELECT DISTINCT ON (txn_id) * FROM txn_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY txn_id, committed_at DESC),
plan AS (
  SELECT DISTINCT ON (plan_id) * FROM plan_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT t.txn_id, t.plan_id, t.deleted_at IS NOT NULL AS is_deleted
FROM txn t WHERE NOT EXISTS (SELECT 1 FROM plan p WHERE p.plan_id = t.plan_id)
