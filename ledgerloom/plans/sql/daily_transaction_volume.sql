-- Daily counts and amounts per currency and side.
-- include documents
-- include models
SELECT transaction_date, currency, side, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(sum((amount * rate)) AS DECIMAL(38,4)) AS total_ngn FROM fact GROUP BY 1, 2, 3
