-- Activity sessions per user separated by gaps over 30 minutes.
-- include documents
-- include models
, o AS (SELECT user_key, txn_timestamp,
               CASE WHEN lag(txn_timestamp) OVER w IS NULL OR txn_timestamp - lag(txn_timestamp) OVER w > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS starts
        FROM fact WHERE user_key IS NOT NULL AND txn_timestamp IS NOT NULL WINDOW w AS (PARTITION BY user_key ORDER BY txn_timestamp)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_key ORDER BY txn_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_key, min(txn_timestamp) AS session_start, max(txn_timestamp) AS session_end, count(*) AS txn_count FROM s GROUP BY user_key, sid
