-- Staged transactions of the raw tables landed at the last run.
WITH plan AS (
  SELECT * FROM (SELECT DISTINCT ON (plan_id) * FROM plan_history
                 WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
  WHERE updated_at IS NOT NULL OR deleted_at IS NOT NULL),
txn AS (
  SELECT * FROM (SELECT DISTINCT ON (txn_id) * FROM txn_history
                 WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY txn_id, committed_at DESC)
  WHERE updated_at IS NOT NULL OR deleted_at IS NOT NULL)
SELECT t.txn_id, t.plan_id, p.customer_uid AS user_id, t.amount, lower(t.side) AS side, upper(t.currency) AS currency,
       t.rate, t.txn_timestamp, t.updated_at, t.deleted_at, t.deleted_at IS NOT NULL AS is_deleted
FROM txn t LEFT JOIN plan p ON p.plan_id = t.plan_id
