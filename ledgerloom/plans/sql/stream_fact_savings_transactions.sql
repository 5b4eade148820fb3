-- The live transactions by their newest images, with the owner of the plan's newest image and the user key.
-- include documents
-- include models
, plans_now AS (SELECT DISTINCT ON (plan_id) * FROM plan_history ORDER BY plan_id, committed_at DESC),
txns_now AS (SELECT DISTINCT ON (txn_id) * FROM txn_history ORDER BY txn_id, committed_at DESC)
SELECT t.txn_id, p.customer_uid AS user_id, d.user_key, t.plan_id, t.amount, upper(t.currency) AS currency, lower(t.side) AS side,
       t.rate, t.txn_timestamp, CAST(t.txn_timestamp AS DATE) AS transaction_date
FROM txns_now t LEFT JOIN plans_now p USING (plan_id) LEFT JOIN dim_users d ON d.user_id = p.customer_uid
WHERE t.deleted_at IS NULL
