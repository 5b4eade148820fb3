-- Rows, distinct rows and repeats of each source table.
SELECT 'user_docs' AS table_name, (SELECT count(*) FROM user_docs) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs)) AS distinct_rows,
       (SELECT count(*) FROM user_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs)) AS repeated
UNION ALL
SELECT 'plan_history', (SELECT count(*) FROM plan_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_history)),
       (SELECT count(*) FROM plan_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_history))
UNION ALL
SELECT 'txn_history', (SELECT count(*) FROM txn_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_history)),
       (SELECT count(*) FROM txn_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_history))
