-- Live plans, live transactions and soft-deleted transactions of the sources as of the last run.
WITH txn AS (
  SELECT DISTINCT ON (txn_id) * FROM txn_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY txn_id, committed_at DESC),
plan AS (
  SELECT DISTINCT ON (plan_id) * FROM plan_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT (SELECT count(*) FROM plan WHERE deleted_at IS NULL) AS live_plans,
       (SELECT count(*) FROM txn WHERE deleted_at IS NULL) AS live_transactions,
       (SELECT count(*) FROM txn WHERE deleted_at IS NOT NULL) AS deleted_transactions
