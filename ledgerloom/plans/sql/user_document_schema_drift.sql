-- Top-level fields and JSON types per export.
-- include documents
SELECT snapshot_at, k AS field,
       CASE json_type(j, '/' || k) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS documents
FROM (SELECT snapshot_at, j, unnest(json_keys(j)) AS k FROM parsed WHERE is_object) GROUP BY ALL
