-- Per live plan: transactions and naira bought, sold and net.
-- include documents
-- include models
, sides AS (SELECT plan_id, count(*) AS n, sum(CASE WHEN side = 'buy' THEN amount * rate END) AS b,
                       sum(CASE WHEN side = 'sell' THEN amount * rate END) AS s FROM fact GROUP BY 1),
  stg_plan AS (SELECT plan_id, customer_uid AS user_id, amount AS target_amount FROM raw_plans WHERE deleted_at IS NULL)
  SELECT p.plan_id, coalesce(s.n, 0) AS txn_count, CAST(coalesce(s.b, 0) AS DECIMAL(38,4)) AS buy_ngn,
         CAST(coalesce(s.s, 0) AS DECIMAL(38,4)) AS sell_ngn, CAST(coalesce(s.b, 0) - coalesce(s.s, 0) AS DECIMAL(38,4)) AS net_ngn
  FROM stg_plan p LEFT JOIN sides s USING (plan_id)
