-- Per event month, transactions whose first image came more than an hour after the event.
WITH first_image AS (
  SELECT DISTINCT ON (txn_id) txn_id, committed_at, txn_timestamp FROM txn_history
  ORDER BY txn_id, committed_at ASC)
SELECT CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, count(*) AS late_count,
       max(CAST(floor((epoch_us(committed_at) - epoch_us(txn_timestamp)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM first_image
WHERE epoch_us(committed_at) - epoch_us(txn_timestamp) > 3600000000
GROUP BY 1
