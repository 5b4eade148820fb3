-- Per plan: distinct versions, first and last commit, final status and delete stamp.
WITH v AS (SELECT DISTINCT * FROM plan_history),
last AS (SELECT DISTINCT ON (plan_id) plan_id, status, deleted_at FROM v ORDER BY plan_id, committed_at DESC)
SELECT v.plan_id, count(*) AS versions, min(committed_at) AS first_committed, max(committed_at) AS last_committed,
       any_value(last.status) AS final_status, any_value(last.deleted_at) AS deleted_at
FROM v JOIN last USING (plan_id) GROUP BY v.plan_id
