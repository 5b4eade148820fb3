-- Naira held per month's end and region, by the owner and home at the close of the month.
WITH statements AS (
-- include monthly_plan_statements
), versions AS (
-- include user_history_scd2
), closes AS (SELECT *, row_number() OVER () AS account, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS close FROM statements),
owned AS (
  SELECT DISTINCT ON (c.account) c.*, p.customer_uid AS owner
  FROM closes c LEFT JOIN plan_history p ON p.plan_id = c.plan_id
  ORDER BY c.account, p.committed_at > c.close, CASE WHEN p.committed_at <= c.close THEN p.committed_at END DESC, p.committed_at),
placed AS (
  SELECT DISTINCT ON (o.account) o.*, upper(trim(v.state, ' ')) AS region
  FROM owned o LEFT JOIN versions v ON v.uid = o.owner
  ORDER BY o.account, v.valid_from > o.close, CASE WHEN v.valid_from <= o.close THEN v.valid_from END DESC, v.valid_from)
SELECT month, region, count(*) AS accounts, count(DISTINCT owner) AS owners, CAST(sum(CAST(closing_ngn AS DECIMAL(28, 6))) AS DOUBLE) AS holdings_ngn
FROM placed GROUP BY month, region
