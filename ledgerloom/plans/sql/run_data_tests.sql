-- The declared data tests over the models built as of the last run.
-- include documents
-- include models
, stg_plan AS (SELECT plan_id FROM raw_plans WHERE deleted_at IS NULL)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (SELECT 'stg_users' AS model, 'user_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM stg_users WHERE user_id IS NULL) AS failures
UNION ALL SELECT 'stg_users', 'user_id', 'unique', (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_savings_plan', 'plan_id', 'not_null', (SELECT count(*) FROM stg_plan WHERE plan_id IS NULL)
UNION ALL SELECT 'stg_savings_plan', 'plan_id', 'unique', (SELECT count(*) FROM (SELECT plan_id FROM stg_plan WHERE plan_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_savings_transactions', 'txn_id', 'not_null', (SELECT count(*) FROM stg_txns WHERE txn_id IS NULL)
UNION ALL SELECT 'stg_savings_transactions', 'txn_id', 'unique', (SELECT count(*) FROM (SELECT txn_id FROM stg_txns WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_savings_transactions', 'amount', 'not_null', (SELECT count(*) FROM stg_txns WHERE amount IS NULL)
UNION ALL SELECT 'stg_savings_transactions', 'side', 'accepted_values', (SELECT count(DISTINCT side) FROM stg_txns WHERE side IS NOT NULL AND side NOT IN ('buy', 'sell'))
UNION ALL SELECT 'dim_users', 'user_key', 'not_null', (SELECT count(*) FROM dim_users WHERE user_key IS NULL)
UNION ALL SELECT 'dim_users', 'user_key', 'unique', (SELECT count(*) FROM (SELECT user_key FROM dim_users WHERE user_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_savings_transactions', 'txn_id', 'not_null', (SELECT count(*) FROM fact WHERE txn_id IS NULL)
UNION ALL SELECT 'fact_savings_transactions', 'txn_id', 'unique', (SELECT count(*) FROM (SELECT txn_id FROM fact WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_savings_transactions', 'user_key', 'relationships', (SELECT count(*) FROM fact WHERE user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM dim_users WHERE user_key IS NOT NULL)))
