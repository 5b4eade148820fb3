-- Consecutive plan images whose owner differs, NULL-safely.
WITH v AS (SELECT DISTINCT * FROM plan_history),
o AS (
  SELECT plan_id, committed_at, customer_uid AS new_owner,
         lag(customer_uid) OVER w AS old_owner, lag(committed_at) OVER w AS prev_at
  FROM v WINDOW w AS (PARTITION BY plan_id ORDER BY committed_at))
SELECT plan_id, committed_at, old_owner, new_owner FROM o
WHERE prev_at IS NOT NULL AND old_owner IS DISTINCT FROM new_owner
