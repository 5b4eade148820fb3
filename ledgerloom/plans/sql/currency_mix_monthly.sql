-- Share of transactions per currency in each month.
-- include documents
-- include models
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, currency, count(*) AS txn_count,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', transaction_date) AS DATE)) AS share
FROM fact GROUP BY 1, 2
