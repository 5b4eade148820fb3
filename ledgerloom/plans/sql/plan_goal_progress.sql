-- Net naira paid into each live plan against its target.
-- include documents
-- include models
, sides AS (SELECT plan_id, count(*) AS n, sum(CASE WHEN side = 'buy' THEN amount * rate END) AS b,
                       sum(CASE WHEN side = 'sell' THEN amount * rate END) AS s FROM fact GROUP BY 1),
  stg_plan AS (SELECT plan_id, customer_uid AS user_id, amount AS target_amount FROM raw_plans WHERE deleted_at IS NULL)
  , net AS (SELECT p.plan_id, p.user_id, p.target_amount, CAST(coalesce(s.b, 0) - coalesce(s.s, 0) AS DECIMAL(38,4)) AS net_ngn
            FROM stg_plan p LEFT JOIN sides s USING (plan_id))
  SELECT *, CASE WHEN target_amount IS NULL OR target_amount = 0 THEN NULL ELSE net_ngn::DOUBLE / target_amount::DOUBLE END AS progress,
         CASE WHEN target_amount IS NULL OR target_amount = 0 THEN NULL ELSE net_ngn::DOUBLE / target_amount::DOUBLE >= 1 END AS reached
  FROM net
