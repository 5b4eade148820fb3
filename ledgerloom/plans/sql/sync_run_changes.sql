-- Per scheduled timestamp-sync run and source: rows extracted, inserted, updated and soft-deleted.
WITH runs AS (SELECT * FROM (VALUES (1, TIMESTAMP '2025-07-01 00:00:00'), (2, TIMESTAMP '2025-10-01 00:00:00'),
                                     (3, TIMESTAMP '2026-01-01 00:00:00')) r(k, ts)),
w0 AS (
  SELECT s.source_name, coalesce(max(c.last_extracted_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS w
  FROM (VALUES ('postgres_savings_plan'), ('postgres_savingstransaction')) s(source_name)
  LEFT JOIN cdc_metadata c ON c.source_name = s.source_name GROUP BY s.source_name),
marks AS (
  SELECT r.k, r.ts, w0.source_name, coalesce(lag(r.ts) OVER (PARTITION BY w0.source_name ORDER BY r.k), w0.w) AS since
  FROM runs r CROSS JOIN w0),
src AS (
  SELECT * FROM (
    SELECT DISTINCT ON (m.k, h.plan_id) m.k, m.ts, m.since, m.source_name, h.plan_id AS id, h.updated_at, h.deleted_at
    FROM marks m JOIN plan_history h ON h.committed_at <= m.ts AND m.source_name = 'postgres_savings_plan'
    ORDER BY m.k, h.plan_id, h.committed_at DESC)
  UNION ALL
  SELECT * FROM (
    SELECT DISTINCT ON (m.k, h.txn_id) m.k, m.ts, m.since, m.source_name, h.txn_id, h.updated_at, h.deleted_at
    FROM marks m JOIN txn_history h ON h.committed_at <= m.ts AND m.source_name = 'postgres_savingstransaction'
    ORDER BY m.k, h.txn_id, h.committed_at DESC)),
extracted AS (SELECT * FROM src WHERE updated_at > since OR deleted_at > since),
flagged AS (
  SELECT e.*, EXISTS (SELECT 1 FROM extracted p WHERE p.source_name = e.source_name AND p.id = e.id AND p.k < e.k) AS known
  FROM extracted e)
SELECT m.ts AS run_ts, m.source_name,
       count(f.id) AS extracted,
       count(f.id) FILTER (WHERE NOT f.known) AS inserted,
       count(f.id) FILTER (WHERE f.known AND f.deleted_at IS NULL) AS updated,
       count(f.id) FILTER (WHERE f.known AND f.deleted_at IS NOT NULL) AS deleted
FROM marks m LEFT JOIN flagged f ON f.k = m.k AND f.source_name = m.source_name
GROUP BY m.ts, m.source_name
