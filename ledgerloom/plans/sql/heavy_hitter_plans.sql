-- Plans holding at least one percent of the live transactions.
-- include documents
-- include models
SELECT plan_id, count(*) AS est_count FROM fact WHERE plan_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)
