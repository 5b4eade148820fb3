-- Per closed month: naira volume known at its close, known now, and the additions, removals and corrections between.
WITH h AS (
  SELECT DISTINCT txn_id, committed_at, deleted_at, txn_timestamp,
         coalesce(amount * rate, 0) AS ngn FROM txn_history WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00'),
months AS (
  SELECT DISTINCT date_trunc('month', txn_timestamp)::DATE AS month,
         date_trunc('month', txn_timestamp) + INTERVAL 1 MONTH AS close FROM h
  WHERE date_trunc('month', txn_timestamp) + INTERVAL 1 MONTH <= TIMESTAMP '2026-01-01 00:00:00'),
closed AS (
  SELECT month, txn_id, ngn FROM (
    SELECT DISTINCT ON (m.month, h.txn_id) m.month, h.* FROM months m JOIN h ON h.committed_at <= m.close
    ORDER BY m.month, h.txn_id, h.committed_at DESC)
  WHERE deleted_at IS NULL AND date_trunc('month', txn_timestamp) = month),
current AS (
  SELECT month, txn_id, ngn FROM (SELECT DISTINCT ON (txn_id) * FROM h ORDER BY txn_id, committed_at DESC) n
  JOIN months m ON date_trunc('month', n.txn_timestamp) = m.month WHERE deleted_at IS NULL)
SELECT month, count(c.ngn) AS closed_count, coalesce(sum(c.ngn), 0) AS closed_ngn,
       coalesce(sum(n.ngn) FILTER (WHERE c.ngn IS NULL), 0) AS added_ngn,
       coalesce(sum(c.ngn) FILTER (WHERE n.ngn IS NULL), 0) AS removed_ngn,
       coalesce(sum(n.ngn - c.ngn), 0) AS corrected_ngn,
       count(n.ngn) AS current_count, coalesce(sum(n.ngn), 0) AS current_ngn
FROM closed c FULL JOIN current n USING (month, txn_id) GROUP BY month
