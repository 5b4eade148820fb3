-- Changes per source table and day against the usual number of that weekday, and days of silence.
WITH images AS (
  SELECT 'plan_history' AS table_name, CAST(committed_at AS DATE) AS day
  FROM (SELECT DISTINCT * FROM plan_history) WHERE committed_at < TIMESTAMP '2026-01-01'
  UNION ALL
  SELECT 'txn_history', CAST(committed_at AS DATE)
  FROM (SELECT DISTINCT * FROM txn_history) WHERE committed_at < TIMESTAMP '2026-01-01'),
calendar AS (
  SELECT table_name, CAST(unnest(generate_series(min(day), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM images GROUP BY table_name),
days AS (
  SELECT c.table_name, c.day, count(i.day) AS changes
  FROM calendar c LEFT JOIN images i ON i.table_name = c.table_name AND i.day = c.day GROUP BY ALL),
usual AS (
  SELECT d.table_name, d.day, CASE WHEN count(*) = 8 THEN median(p.changes) END AS expected
  FROM days d JOIN days p ON p.table_name = d.table_name AND d.day - p.day IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY ALL)
SELECT table_name, day, changes,
       day - (SELECT max(p.day) FROM days p WHERE p.table_name = d.table_name AND p.day <= d.day AND p.changes > 0) AS silent_days,
       expected,
       CASE WHEN changes < expected / 2 THEN 'low' WHEN changes > 2 * expected THEN 'high' WHEN expected IS NOT NULL THEN 'none' END AS alert
FROM days d LEFT JOIN usual USING (table_name, day)
