-- Per user: plans, live transactions, dates and naira volume.
-- include documents
-- include models
, plans AS (SELECT customer_uid AS user_id, count(*) AS n FROM raw_plans WHERE deleted_at IS NULL GROUP BY 1),
tx AS (SELECT user_key, count(*) AS n, min(transaction_date) AS f, max(transaction_date) AS l, CAST(sum(amount * rate) AS DECIMAL(38,4)) AS s FROM fact GROUP BY 1)
SELECT d.user_id, coalesce(p.n, 0) AS plans, coalesce(t.n, 0) AS txn_count, t.f AS first_txn_date, t.l AS last_txn_date, t.s AS total_ngn
FROM dim_users d LEFT JOIN plans p ON p.user_id = d.user_id LEFT JOIN tx t ON t.user_key = d.user_key
