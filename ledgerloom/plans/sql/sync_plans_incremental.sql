-- Raw table after the three scheduled timestamp syncs of plan_history.
WITH w0 AS (
  SELECT coalesce(max(last_extracted_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS w
  FROM cdc_metadata WHERE source_name = 'postgres_savings_plan'),
runs AS (SELECT * FROM (VALUES (1, TIMESTAMP '2025-07-01 00:00:00'), (2, TIMESTAMP '2025-10-01 00:00:00'),
                                (3, TIMESTAMP '2026-01-01 00:00:00')) r(k, ts)),
marks AS (SELECT k, ts, coalesce(lag(ts) OVER (ORDER BY k), (SELECT w FROM w0)) AS since FROM runs),
src AS (
  SELECT DISTINCT ON (m.k, h.plan_id) m.k, m.ts AS run_ts, m.since, h.*
  FROM marks m JOIN plan_history h ON h.committed_at <= m.ts
  ORDER BY m.k, h.plan_id, h.committed_at DESC),
extracted AS (SELECT * FROM src WHERE updated_at > since OR deleted_at > since)
SELECT plan_id, product_type, customer_uid, amount, frequency, start_date, end_date, status, created_at, updated_at, deleted_at, run_ts AS extracted_at
FROM (SELECT DISTINCT ON (plan_id) * FROM extracted ORDER BY plan_id, k DESC)
