-- Per transaction, the image with the greatest commit time among all images.
SELECT DISTINCT ON (txn_id) * FROM txn_history ORDER BY txn_id, committed_at DESC
