-- Soft-deleted transactions per day of deletion, with the delay after the event in hours.
WITH txn AS (
  SELECT DISTINCT ON (txn_id) * FROM txn_history
  WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY txn_id, committed_at DESC)
SELECT CAST(deleted_at AS DATE) AS delete_date, count(*) AS deleted,
       avg(epoch_us(deleted_at) - epoch_us(txn_timestamp)) / 3600000000.0 AS avg_delay_hours,
       max(epoch_us(deleted_at) - epoch_us(txn_timestamp)) / 3600000000.0 AS max_delay_hours
FROM txn WHERE deleted_at IS NOT NULL GROUP BY 1
