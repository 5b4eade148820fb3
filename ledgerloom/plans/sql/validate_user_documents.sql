-- Export lines the sync rejects, with the reason.
-- include documents
SELECT snapshot_at, body, CASE WHEN NOT is_object THEN 'not_json' ELSE 'no_key' END AS reason
FROM parsed WHERE NOT is_object OR uid IS NULL OR uid = ''
