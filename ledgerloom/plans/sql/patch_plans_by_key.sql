-- Plans as of the first run, patched with the non-NULL status and delete stamp of their latest later image.
WITH target AS (
  SELECT DISTINCT ON (plan_id) * FROM plan_history
  WHERE committed_at <= TIMESTAMP '2025-07-01 00:00:00' ORDER BY plan_id, committed_at DESC),
patch AS (
  SELECT DISTINCT ON (plan_id) plan_id, status, deleted_at FROM plan_history
  WHERE committed_at > TIMESTAMP '2025-07-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT t.plan_id, t.product_type, t.customer_uid, t.amount, t.frequency, t.start_date, t.end_date,
       coalesce(p.status, t.status) AS status, t.created_at, t.updated_at,
       coalesce(p.deleted_at, t.deleted_at) AS deleted_at, t.committed_at
FROM target t LEFT JOIN patch p USING (plan_id)
