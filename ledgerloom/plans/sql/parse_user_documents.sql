-- Export lines with the landed fields and shape flags.
-- include documents
SELECT snapshot_at, is_object, oid, uid, first_name, last_name, occupation, state, has_state, extra_fields FROM parsed
