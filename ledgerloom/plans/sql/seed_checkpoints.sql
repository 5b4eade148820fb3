-- The checkpoint table with a never-run row for each source that lacks one.
SELECT source_name, last_extracted_timestamp, last_extraction_status, records_extracted, updated_at FROM cdc_metadata
UNION ALL
SELECT s.source_name, TIMESTAMP '1970-01-01 00:00:00', 'never_run', 0, TIMESTAMP '2026-01-01 00:00:00'
FROM (VALUES ('mongodb_users'), ('postgres_savings_plan'), ('postgres_savingstransaction')) s(source_name)
WHERE NOT EXISTS (SELECT 1 FROM cdc_metadata c WHERE c.source_name = s.source_name)
