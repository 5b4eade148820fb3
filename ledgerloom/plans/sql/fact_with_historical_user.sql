-- Live transactions with the owner's profile version at the transaction time.
-- include documents
-- include models
, hseq AS (SELECT *, lag(snapshot_at) OVER w IS NULL
                      OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w
                      OR occupation IS DISTINCT FROM lag(occupation) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS starts
            FROM winners WINDOW w AS (PARTITION BY uid ORDER BY snapshot_at)),
  versions AS (SELECT uid, snapshot_at AS valid_from, lead(snapshot_at) OVER (PARTITION BY uid ORDER BY snapshot_at) AS valid_to,
                      first_name, last_name, occupation, state FROM hseq WHERE starts)
, v AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY uid) AS earliest FROM versions)
SELECT t.txn_id, t.user_id AS uid, v.valid_from AS version_from, v.occupation, v.state
FROM stg_txns t LEFT JOIN v ON v.uid = t.user_id
     AND (v.earliest OR v.valid_from <= t.txn_timestamp)
     AND (v.valid_to IS NULL OR t.txn_timestamp < v.valid_to OR (t.txn_timestamp IS NULL AND v.earliest))
WHERE NOT t.is_deleted
