-- Every due period of every plan listed on its own and held against the payments.
-- include documents
-- include models
, plans AS (
  SELECT plan_id, customer_uid AS user_id, start_date, end_date,
         CASE frequency WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH END AS step
  FROM raw_plans WHERE deleted_at IS NULL),
scheduled AS (
  SELECT *, least(end_date, DATE '2025-12-31') AS until FROM plans
  WHERE step IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
numbered AS (SELECT *, unnest(range(0, greatest(0, until - start_date) + 1)) AS k FROM scheduled),
periods AS (
  SELECT plan_id, k, until, CAST(start_date + step * k AS DATE) AS first_day, CAST(start_date + step * (k + 1) AS DATE) - 1 AS last_day
  FROM numbered),
due AS (
  SELECT p.plan_id, p.k, count(f.txn_id) > 0 AS paid
  FROM periods p LEFT JOIN fact f ON f.plan_id = p.plan_id AND f.side = 'buy' AND f.transaction_date BETWEEN p.first_day AND p.last_day
  WHERE p.last_day <= p.until GROUP BY p.plan_id, p.k),
totals AS (
  SELECT plan_id, count(*) AS due, count(*) FILTER (paid) AS paid, count(*) - coalesce(max(k + 1) FILTER (paid), 0) AS missed
  FROM due GROUP BY plan_id)
SELECT p.plan_id, p.user_id,
       CASE WHEN s.plan_id IS NOT NULL THEN coalesce(t.due, 0) END AS due_periods,
       CASE WHEN s.plan_id IS NOT NULL THEN coalesce(t.paid, 0) END AS paid_periods,
       CASE WHEN s.plan_id IS NOT NULL THEN coalesce(t.missed, 0) END AS missed_in_a_row
FROM plans p LEFT JOIN scheduled s ON s.plan_id = p.plan_id LEFT JOIN totals t ON t.plan_id = p.plan_id
