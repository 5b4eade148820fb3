-- Checkpoint rows of each scheduled timestamp sync of the plan and transaction sources.
WITH runs AS (SELECT * FROM (VALUES (1, TIMESTAMP '2025-07-01 00:00:00'), (2, TIMESTAMP '2025-10-01 00:00:00'),
                                     (3, TIMESTAMP '2026-01-01 00:00:00')) r(k, ts)),
sources AS (SELECT * FROM (VALUES ('postgres_savings_plan'), ('postgres_savingstransaction')) s(source_name)),
w0 AS (
  SELECT s.source_name, coalesce(max(c.last_extracted_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS w
  FROM sources s LEFT JOIN cdc_metadata c ON c.source_name = s.source_name GROUP BY s.source_name),
marks AS (
  SELECT r.k, r.ts, s.source_name,
         coalesce(lag(r.ts) OVER (PARTITION BY s.source_name ORDER BY r.k), w0.w) AS since
  FROM runs r CROSS JOIN sources s JOIN w0 ON w0.source_name = s.source_name),
plan_src AS (
  SELECT DISTINCT ON (m.k, h.plan_id) m.k, m.since, h.updated_at, h.deleted_at
  FROM marks m JOIN plan_history h ON h.committed_at <= m.ts AND m.source_name = 'postgres_savings_plan'
  ORDER BY m.k, h.plan_id, h.committed_at DESC),
txn_src AS (
  SELECT DISTINCT ON (m.k, h.txn_id) m.k, m.since, h.updated_at, h.deleted_at
  FROM marks m JOIN txn_history h ON h.committed_at <= m.ts AND m.source_name = 'postgres_savingstransaction'
  ORDER BY m.k, h.txn_id, h.committed_at DESC),
counts AS (
  SELECT k, 'postgres_savings_plan' AS source_name, count(*) AS n FROM plan_src
  WHERE updated_at > since OR deleted_at > since GROUP BY k
  UNION ALL
  SELECT k, 'postgres_savingstransaction', count(*) FROM txn_src
  WHERE updated_at > since OR deleted_at > since GROUP BY k)
SELECT m.ts AS run_ts, m.source_name, m.ts AS last_extracted_timestamp, 'success' AS last_extraction_status,
       coalesce(c.n, 0) AS records_extracted
FROM marks m LEFT JOIN counts c ON c.k = m.k AND c.source_name = m.source_name
