-- Monthly statement of each plan and currency, with the closing balance in naira.
-- include documents
-- include models
, counted AS (
  SELECT plan_id, currency, CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount, side FROM fact
  WHERE transaction_date <= DATE '2025-12-31' AND amount IS NOT NULL AND side IN ('buy', 'sell')),
accounts AS (SELECT plan_id, currency, min(month) AS first_month FROM counted GROUP BY plan_id, currency),
months AS (
  SELECT plan_id, currency, CAST(unnest(generate_series(first_month, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM accounts),
moved AS (
  SELECT m.plan_id, m.currency, m.month, coalesce(sum(CASE WHEN side = 'buy' THEN amount END), 0) AS paid_in,
         coalesce(sum(CASE WHEN side = 'sell' THEN amount END), 0) AS paid_out
  FROM months m LEFT JOIN counted c ON c.plan_id IS NOT DISTINCT FROM m.plan_id
       AND c.currency IS NOT DISTINCT FROM m.currency AND c.month = m.month
  GROUP BY m.plan_id, m.currency, m.month),
balances AS (SELECT *, sum(paid_in - paid_out) OVER (PARTITION BY plan_id, currency ORDER BY month) AS closing FROM moved),
rates AS (
  SELECT currency, transaction_date, CAST(sum(rate) AS DOUBLE) / count(rate) AS rate FROM fact
  WHERE rate IS NOT NULL GROUP BY currency, transaction_date),
month_rates AS (
  SELECT m.currency, m.month, arg_max(r.rate, r.transaction_date) AS rate
  FROM (SELECT DISTINCT currency, month FROM months) m
  JOIN rates r ON r.currency = m.currency AND r.transaction_date <= last_day(m.month)
  GROUP BY m.currency, m.month)
SELECT b.plan_id, b.currency, b.month, closing - paid_in + paid_out AS opening, paid_in, paid_out, closing,
       CAST(closing AS DOUBLE) * r.rate AS closing_ngn
FROM balances b LEFT JOIN month_rates r ON r.currency = b.currency AND r.month = b.month
