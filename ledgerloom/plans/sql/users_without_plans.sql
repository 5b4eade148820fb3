-- Users of the newest export owning no plan.
-- include documents
, plan AS (SELECT DISTINCT ON (plan_id) * FROM plan_history WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT uid FROM winners WHERE snapshot_at = TIMESTAMP '2026-01-01 00:00:00'
AND uid NOT IN (SELECT customer_uid FROM plan WHERE customer_uid IS NOT NULL)
