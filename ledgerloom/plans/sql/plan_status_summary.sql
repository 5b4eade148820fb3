-- Plans per product type and status as of the last run.
WITH plan AS (
  SELECT DISTINCT ON (plan_id) * FROM plan_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
SELECT product_type, status, count(*) AS plans, count(deleted_at) AS deleted_plans,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_target
FROM plan GROUP BY product_type, status
