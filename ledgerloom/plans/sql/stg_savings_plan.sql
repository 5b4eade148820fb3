-- Staged live plans of the raw plan table landed at the last run.
WITH raw AS (
  SELECT * FROM (SELECT DISTINCT ON (plan_id) * FROM plan_history
                 WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC)
  WHERE updated_at IS NOT NULL OR deleted_at IS NOT NULL)
SELECT plan_id, customer_uid AS user_id, product_type AS plan_type, amount AS target_amount, start_date, end_date,
       frequency, status, created_at, updated_at, TIMESTAMP '2026-01-01 00:00:00' AS extracted_at
FROM raw WHERE deleted_at IS NULL
