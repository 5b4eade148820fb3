-- Naira volume by region and occupation with subtotals.
-- include documents
-- include models
, j AS (SELECT d.state_code, d.occupation, f.amount * f.rate AS ngn FROM fact f LEFT JOIN dim_users d ON d.user_key = f.user_key)
SELECT 'state_occupation' AS level, state_code, occupation, count(*) AS txn_count, CAST(sum(ngn) AS DECIMAL(38,4)) AS total_ngn FROM j GROUP BY 2, 3
UNION ALL SELECT 'state', state_code, NULL, count(*), CAST(sum(ngn) AS DECIMAL(38,4)) FROM j GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*), CAST(sum(ngn) AS DECIMAL(38,4)) FROM j
