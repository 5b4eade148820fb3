-- First 50 active, undeleted plans by plan id.
WITH plan AS (
  SELECT DISTINCT ON (plan_id) * FROM plan_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT plan_id, customer_uid, start_date FROM plan
WHERE status = 'active' AND deleted_at IS NULL ORDER BY plan_id LIMIT 50
