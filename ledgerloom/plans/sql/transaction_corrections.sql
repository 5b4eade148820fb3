-- Transactions with two or more distinct amounts over their distinct images (NULL is a value).
WITH v AS (SELECT DISTINCT * FROM txn_history),
per AS (
  SELECT txn_id, count(*) AS versions,
         count(DISTINCT coalesce(CAST(amount AS VARCHAR), '<null>')) AS amounts,
         list(amount ORDER BY committed_at)[1] AS first_amount, list(amount ORDER BY committed_at DESC)[1] AS final_amount
  FROM v GROUP BY txn_id)
SELECT txn_id, versions, first_amount, final_amount FROM per WHERE amounts >= 2
