-- Business keys carried by two or more documents in one export.
-- include documents
SELECT snapshot_at, uid, count(DISTINCT oid) AS documents, max(oid) AS winning_oid
FROM usable GROUP BY snapshot_at, uid HAVING count(DISTINCT oid) >= 2
