-- Per plan, the image with the greatest commit time among all images.
SELECT DISTINCT ON (plan_id) * FROM plan_history ORDER BY plan_id, committed_at DESC
