-- The three users with the largest naira volume per region.
-- include documents
-- include models
, per AS (SELECT d.state_code, d.user_id, CAST(sum(f.amount * f.rate) AS DECIMAL(38,4)) AS total_ngn
          FROM fact f JOIN dim_users d ON d.user_key = f.user_key WHERE d.state_code IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY state_code ORDER BY total_ngn DESC, user_id) AS INTEGER) AS rank
           FROM per WHERE total_ngn IS NOT NULL)
SELECT state_code, rank, user_id, total_ngn FROM ranked WHERE rank <= 3
