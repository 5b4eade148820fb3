-- The fact built at the previous run, refreshed at the last run.
-- include documents
-- include models
, raw_users_t1_seq AS (
  SELECT *, lag(canon) OVER (PARTITION BY uid ORDER BY snapshot_at) AS prev_canon FROM winners
  WHERE snapshot_at IN (TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-10-01 00:00:00')),
raw_users_t1_last AS (SELECT DISTINCT ON (uid) * FROM raw_users_t1_seq ORDER BY uid, snapshot_at DESC),
raw_users_t1 AS (
  SELECT l.uid, l.first_name, l.last_name, l.occupation, l.state, md5(l.canon) AS record_hash,
         s.extracted_at, s.updated_at
  FROM raw_users_t1_last l JOIN (
    SELECT uid, min(snapshot_at) AS extracted_at,
           max(CASE WHEN prev_canon IS NULL OR prev_canon <> canon THEN snapshot_at END) AS updated_at
    FROM raw_users_t1_seq GROUP BY uid) s USING (uid)),
stg_users_t1 AS (
  SELECT uid AS user_id, CASE WHEN first_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(first_name, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substring(r, 1, 1)) || substring(r, 2) ELSE r END), '') END AS first_name, CASE WHEN last_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(trim(last_name, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substring(r, 1, 1)) || substring(r, 2) ELSE r END), '') END AS last_name,
         lower(trim(occupation, ' ')) AS occupation, upper(trim(state, ' ')) AS state_code,
         coalesce(updated_at, extracted_at) AS record_timestamp
  FROM raw_users_t1 WHERE uid IS NOT NULL),
dim_users_t1 AS (
  SELECT user_id || '_' || strftime(record_timestamp, '%Y%m%d%H%M%S') AS user_key, user_id, first_name, last_name,
         occupation, state_code, record_timestamp AS effective_start_date, DATE '9999-12-31' AS effective_end_date,
         true AS is_current
  FROM stg_users_t1),
raw_plans_t1 AS (
  SELECT * FROM (SELECT DISTINCT ON (plan_id) * FROM plan_history
                 WHERE committed_at <= TIMESTAMP '2025-10-01 00:00:00' ORDER BY plan_id, committed_at DESC)
  WHERE updated_at IS NOT NULL OR deleted_at IS NOT NULL),
raw_txns_t1 AS (
  SELECT * FROM (SELECT DISTINCT ON (txn_id) * FROM txn_history
                 WHERE committed_at <= TIMESTAMP '2025-10-01 00:00:00' ORDER BY txn_id, committed_at DESC)
  WHERE updated_at IS NOT NULL OR deleted_at IS NOT NULL),
stg_txns_t1 AS (
  SELECT t.txn_id, t.plan_id, p.customer_uid AS user_id, t.amount, lower(t.side) AS side,
         upper(t.currency) AS currency, t.rate, t.txn_timestamp, t.updated_at, t.deleted_at,
         t.deleted_at IS NOT NULL AS is_deleted
  FROM raw_txns_t1 t LEFT JOIN raw_plans_t1 p ON p.plan_id = t.plan_id),
fact_t1 AS (
  SELECT t.txn_id, d.user_key, t.plan_id, t.amount, t.currency, t.side, t.rate, t.txn_timestamp,
         CAST(t.txn_timestamp AS DATE) AS transaction_date
  FROM stg_txns_t1 t LEFT JOIN dim_users_t1 d ON d.user_id = t.user_id AND d.is_current
  WHERE NOT t.is_deleted),
mark AS (SELECT coalesce(max(txn_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS m FROM fact_t1),
fresh AS (SELECT * FROM fact WHERE txn_timestamp > (SELECT m FROM mark)),
fact_inc AS (SELECT * FROM fact_t1 WHERE txn_id NOT IN (SELECT txn_id FROM fresh) UNION ALL SELECT * FROM fresh)
SELECT * FROM fact_inc
