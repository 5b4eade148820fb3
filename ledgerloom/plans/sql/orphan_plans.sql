-- Plans whose owner is the key of no usable document.
-- include documents
, plan AS (SELECT DISTINCT ON (plan_id) * FROM plan_history WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT plan_id, customer_uid, deleted_at IS NOT NULL AS is_deleted FROM plan
WHERE customer_uid IS NOT NULL AND customer_uid NOT IN (SELECT uid FROM usable)
