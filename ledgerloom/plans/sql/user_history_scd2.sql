-- One version per change of the landed fields.
-- include documents
, seq AS (SELECT *, lag(snapshot_at) OVER w IS NULL
                      OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w
                      OR occupation IS DISTINCT FROM lag(occupation) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS starts
            FROM winners WINDOW w AS (PARTITION BY uid ORDER BY snapshot_at)),
  versions AS (SELECT uid, snapshot_at AS valid_from, lead(snapshot_at) OVER (PARTITION BY uid ORDER BY snapshot_at) AS valid_to,
                      first_name, last_name, occupation, state FROM seq WHERE starts)
  SELECT uid, valid_from, valid_to, valid_to IS NULL AS is_current, first_name, last_name, occupation, state FROM versions
