-- Runs of the capture of all three sources, by the start that did them.
WITH synced AS (
-- include sync_source_tables
),
runs AS (
  SELECT run_ts, source_name, records_extracted FROM synced
  UNION ALL
  SELECT snapshot_at, 'mongodb_users', count(*) FROM user_docs
  WHERE snapshot_at IN (TIMESTAMP '2025-07-01 00:00:00', TIMESTAMP '2025-10-01 00:00:00', TIMESTAMP '2026-01-01 00:00:00')
  GROUP BY snapshot_at),
stored AS (SELECT source_name, max(last_extracted_timestamp) AS mark FROM cdc_metadata GROUP BY source_name)
SELECT run_ts, source_name, CASE WHEN run_ts < TIMESTAMP '2026-01-01 00:00:00' THEN 1 ELSE 2 END AS start_no,
       coalesce(lag(run_ts) OVER (PARTITION BY source_name ORDER BY run_ts), mark, TIMESTAMP '1970-01-01 00:00:00') AS watermark_before,
       records_extracted
FROM runs LEFT JOIN stored USING (source_name)
