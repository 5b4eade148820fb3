-- Users whose key has the same plain form as the owner of a plan that matches no user.
-- include documents
, plan AS (SELECT DISTINCT ON (plan_id) * FROM plan_history WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00' ORDER BY plan_id, committed_at DESC),
orphans AS (SELECT plan_id, customer_uid FROM plan WHERE customer_uid IS NOT NULL AND customer_uid NOT IN (SELECT uid FROM usable)),
keys AS (SELECT uid AS k FROM usable UNION SELECT customer_uid FROM orphans),
bare AS (SELECT k, trim(k, ' ') AS rest, ltrim(trim(k, ' '), '0') AS digits FROM keys),
plain AS (
  SELECT k, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN 'user_' || repeat('0', greatest(0, 6 - length(digits))) || digits ELSE rest END AS form
  FROM bare),
users AS (SELECT form, count(*) AS n, min(k) AS uid FROM plain WHERE k IN (SELECT uid FROM usable) GROUP BY form)
SELECT o.plan_id, o.customer_uid, coalesce(u.n, 0) AS candidates, CASE WHEN u.n = 1 THEN u.uid END AS recovered_uid
FROM orphans o JOIN plain p ON p.k = o.customer_uid LEFT JOIN users u ON u.form = p.form
