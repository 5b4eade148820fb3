-- Row images, distinct keys and newest commit per relational source.
SELECT 'plan_history' AS table_name, count(*) AS images, count(DISTINCT plan_id) AS keys, max(committed_at) AS latest_commit FROM plan_history
UNION ALL
SELECT 'txn_history', count(*), count(DISTINCT txn_id), max(committed_at) FROM txn_history
