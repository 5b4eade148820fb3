-- Seven-day rolling naira volume per user region.
-- include documents
-- include models
, daily AS (SELECT d.state_code, f.transaction_date, sum(f.amount * f.rate) AS day_sum
            FROM fact f LEFT JOIN dim_users d ON d.user_key = f.user_key GROUP BY 1, 2)
SELECT state_code, transaction_date, CAST(day_sum AS DECIMAL(38,4)) AS day_ngn,
       CAST(sum(day_sum) OVER (PARTITION BY state_code ORDER BY transaction_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ngn_7d
FROM daily
