-- Monthly naira volume per user region.
-- include documents
-- include models
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, d.state_code, count(*) AS txn_count,
       CAST(sum(f.amount * f.rate) AS DECIMAL(38,4)) AS total_ngn
FROM fact f LEFT JOIN dim_users d ON d.user_key = f.user_key GROUP BY 1, 2
