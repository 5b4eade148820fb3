-- Rows checked and failed per source table, month and rule.
-- include documents
-- include models
, lines AS (SELECT DISTINCT snapshot_at, body, is_object, uid FROM parsed),
plans AS (SELECT DISTINCT * FROM plan_history),
txns AS (SELECT DISTINCT * FROM txn_history),
verdicts AS (
  SELECT 'user_docs' AS table_name, snapshot_at AS stamp, unnest([
    {'rule': 'not_json', 'fails': NOT is_object}, {'rule': 'no_key', 'fails': is_object AND coalesce(uid, '') = ''}]) AS v FROM lines
  UNION ALL
  SELECT 'plan_history', committed_at, unnest([
    {'rule': 'amount_null', 'fails': amount IS NULL},
    {'rule': 'product_type_invalid', 'fails': coalesce(product_type, '') NOT IN ('fixed_savings', 'target_savings', 'flexible_savings', 'naira_savings', 'dollar_savings')},
    {'rule': 'frequency_invalid', 'fails': coalesce(frequency, '') NOT IN ('daily', 'weekly', 'monthly')},
    {'rule': 'status_invalid', 'fails': coalesce(status, '') NOT IN ('active', 'paused', 'completed', 'cancelled')},
    {'rule': 'owner_unknown', 'fails': NOT EXISTS (SELECT 1 FROM raw_users u WHERE u.uid = customer_uid)},
    {'rule': 'period_invalid', 'fails': start_date IS NULL OR end_date IS NULL OR end_date < start_date},
    {'rule': 'stamp_null', 'fails': updated_at IS NULL AND deleted_at IS NULL}]) FROM plans
  UNION ALL
  SELECT 'txn_history', committed_at, unnest([
    {'rule': 'amount_null', 'fails': amount IS NULL},
    {'rule': 'side_invalid', 'fails': coalesce(lower(side), '') NOT IN ('buy', 'sell')},
    {'rule': 'currency_invalid', 'fails': coalesce(upper(currency), '') NOT IN ('NGN', 'USD', 'GBP', 'EUR')},
    {'rule': 'rate_null', 'fails': rate IS NULL},
    {'rule': 'plan_unknown', 'fails': NOT EXISTS (SELECT 1 FROM plan_history p WHERE p.plan_id = txns.plan_id)},
    {'rule': 'stamp_null', 'fails': updated_at IS NULL AND deleted_at IS NULL},
    {'rule': 'stamped_ahead', 'fails': coalesce(txn_timestamp > committed_at, false)}]) FROM txns)
SELECT table_name, CAST(date_trunc('month', stamp) AS DATE) AS month, v.rule AS rule, count(*) AS checked, count(*) FILTER (v.fails) AS failed
FROM verdicts GROUP BY ALL
