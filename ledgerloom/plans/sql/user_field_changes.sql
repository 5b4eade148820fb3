-- Field changes between consecutive exports of a user.
-- include documents
, seq AS (SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name,
                 lag(occupation) OVER w AS p_occupation, lag(state) OVER w AS p_state, lag(snapshot_at) OVER w AS p_at
          FROM winners WINDOW w AS (PARTITION BY uid ORDER BY snapshot_at))
SELECT uid, snapshot_at, 'first_name' AS field, p_first_name AS old_value, first_name AS new_value FROM seq WHERE p_at IS NOT NULL AND first_name IS DISTINCT FROM p_first_name
UNION ALL SELECT uid, snapshot_at, 'last_name', p_last_name, last_name FROM seq WHERE p_at IS NOT NULL AND last_name IS DISTINCT FROM p_last_name
UNION ALL SELECT uid, snapshot_at, 'occupation', p_occupation, occupation FROM seq WHERE p_at IS NOT NULL AND occupation IS DISTINCT FROM p_occupation
UNION ALL SELECT uid, snapshot_at, 'state', p_state, state FROM seq WHERE p_at IS NOT NULL AND state IS DISTINCT FROM p_state
