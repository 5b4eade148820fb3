-- Distinct transaction images failing any rule, with the failed rule names sorted.
WITH v AS (SELECT DISTINCT * FROM txn_history),
known AS (SELECT DISTINCT plan_id FROM plan_history),
r AS (
  SELECT v.txn_id, v.committed_at, list_sort(list_filter([
    CASE WHEN v.amount IS NULL THEN 'amount_null' END,
    CASE WHEN lower(v.side) IS NULL OR lower(v.side) NOT IN ('buy', 'sell') THEN 'side_invalid' END,
    CASE WHEN upper(v.currency) IS NULL OR upper(v.currency) NOT IN ('NGN', 'USD', 'GBP', 'EUR') THEN 'currency_invalid' END,
    CASE WHEN v.rate IS NULL THEN 'rate_null' END,
    CASE WHEN k.plan_id IS NULL THEN 'plan_unknown' END,
    CASE WHEN v.updated_at IS NULL AND v.deleted_at IS NULL THEN 'stamp_null' END,
    CASE WHEN v.txn_timestamp > v.committed_at THEN 'stamped_ahead' END], lambda x: x IS NOT NULL)) AS reasons
  FROM v LEFT JOIN known k ON k.plan_id = v.plan_id)
SELECT txn_id, committed_at, reasons FROM r WHERE len(reasons) > 0
