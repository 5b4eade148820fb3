-- The ten plans with the largest naira volume.
-- include documents
-- include models
, per AS (SELECT plan_id, count(*) AS txn_count, CAST(sum(amount * rate) AS DECIMAL(38,4)) AS total_ngn FROM fact GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_ngn DESC, plan_id) AS INTEGER) AS rank, plan_id, txn_count, total_ngn
FROM per WHERE total_ngn IS NOT NULL ORDER BY total_ngn DESC, plan_id LIMIT 10
