-- Running naira net balance of each plan by day.
-- include documents
-- include models
, daily AS (SELECT plan_id, transaction_date, sum(CASE WHEN side = 'buy' THEN amount * rate ELSE -(amount * rate) END) AS day_net
            FROM fact WHERE side IN ('buy', 'sell') AND amount * rate IS NOT NULL GROUP BY 1, 2)
SELECT plan_id, transaction_date, CAST(day_net AS DECIMAL(38,4)) AS day_net,
       CAST(sum(day_net) OVER (PARTITION BY plan_id, transaction_date IS NULL ORDER BY transaction_date) AS DECIMAL(38,4)) AS cumulative_net FROM daily
