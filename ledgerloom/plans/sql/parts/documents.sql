WITH docs AS (
  SELECT snapshot_at, body AS line,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS body
  FROM user_docs),
parsed AS (
  SELECT snapshot_at, line AS body, body AS j, body IS NOT NULL AS is_object,
         coalesce(CASE WHEN is_object AND json_type(j, '/_id') = 'OBJECT' THEN CASE WHEN json_type(j, '/_id/$oid') = 'VARCHAR' THEN json_extract_string(j, '/_id/$oid') END END,
                  CASE WHEN json_type(j, '/_id') = 'VARCHAR' THEN json_extract_string(j, '/_id') END) AS oid,
         CASE WHEN is_object AND (json_type(j, '/Uid') = 'VARCHAR' OR json_type(j, '/Uid') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))
              THEN json_extract_string(j, '/Uid') END AS uid,
         CASE WHEN json_type(j, '/firstName') = 'VARCHAR' THEN json_extract_string(j, '/firstName') END AS first_name,
         CASE WHEN json_type(j, '/lastName') = 'VARCHAR' THEN json_extract_string(j, '/lastName') END AS last_name,
         CASE WHEN json_type(j, '/occupation') = 'VARCHAR' THEN json_extract_string(j, '/occupation') END AS occupation,
         CASE WHEN json_type(j, '/state') = 'VARCHAR' THEN json_extract_string(j, '/state') END AS state,
         coalesce(is_object AND list_contains(json_keys(j), 'state'), false) AS has_state,
         CASE WHEN is_object THEN list_sort(list_distinct(list_filter(json_keys(j),
              lambda k: k NOT IN ('_id', 'Uid', 'firstName', 'lastName', 'occupation', 'state'))))
              ELSE [] END AS extra_fields
  FROM docs),
usable AS (SELECT * FROM parsed WHERE is_object AND uid IS NOT NULL AND uid <> ''),
winners AS (
  SELECT DISTINCT ON (snapshot_at, uid) snapshot_at, uid, oid, j, first_name, last_name, occupation, state,
         '{' || array_to_string(list_transform(list_sort(list_filter(json_keys(j), lambda k: k <> '_id')), lambda k: to_json(k) || ': ' || CASE WHEN json_type(j, '/' || k) = 'OBJECT' THEN '{' || array_to_string(list_transform(list_sort(json_keys(json_extract(j, '/' || k))), lambda k2: to_json(k2) || ':' || json(json_extract(j, '/' || k || '/' || k2))), ',') || '}' ELSE json(json_extract(j, '/' || k)) END), ', ') || '}' AS canon
  FROM usable ORDER BY snapshot_at, uid, oid DESC NULLS LAST, body DESC)
