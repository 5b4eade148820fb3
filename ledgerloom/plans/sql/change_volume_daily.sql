-- Daily inserts, updates and soft deletes committed per source table.
WITH p AS (SELECT DISTINCT * FROM plan_history),
t AS (SELECT DISTINCT * FROM txn_history),
kinds AS (
  SELECT 'plan_history' AS table_name, committed_at,
         CASE WHEN lag(committed_at) OVER w IS NULL THEN 'insert'
              WHEN deleted_at IS NOT NULL AND lag(deleted_at) OVER w IS NULL THEN 'delete'
              ELSE 'update' END AS kind
  FROM p WINDOW w AS (PARTITION BY plan_id ORDER BY committed_at)
  UNION ALL
  SELECT 'txn_history', committed_at,
         CASE WHEN lag(committed_at) OVER w IS NULL THEN 'insert'
              WHEN deleted_at IS NOT NULL AND lag(deleted_at) OVER w IS NULL THEN 'delete'
              ELSE 'update' END
  FROM t WINDOW w AS (PARTITION BY txn_id ORDER BY committed_at))
SELECT table_name, CAST(committed_at AS DATE) AS commit_date, kind, count(*) AS changes
FROM kinds GROUP BY ALL
