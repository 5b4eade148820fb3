-- Users, live transactions and naira volume per occupation.
-- include documents
-- include models
, per_user AS (SELECT user_key, count(*) AS n, sum(amount * rate) AS s FROM fact GROUP BY 1)
SELECT d.occupation, count(*) AS users, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS txn_count, CAST(sum(p.s) AS DECIMAL(38,4)) AS total_ngn
FROM dim_users d LEFT JOIN per_user p ON p.user_key = d.user_key GROUP BY 1
