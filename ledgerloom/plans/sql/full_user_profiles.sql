-- Remaining document fields of each user's newest document, typed, with those that don't fit.
-- include documents
, newest AS (SELECT DISTINCT ON (uid) uid, j FROM winners ORDER BY uid, snapshot_at DESC),
kinds AS (
  SELECT uid, j, json_type(j, '/createdAt') AS created, json_type(j, '/createdAt/$date') AS day, json_extract_string(j, '/createdAt/$date') AS stamp,
         json_type(j, '/channel') AS channel, json_type(j, '/tier') AS tier, json_type(j, '/notes') AS notes, json_type(j, '/referrals') AS referrals,
         json_type(j, '/kyc') AS kyc, json_type(j, '/kyc/level') AS level, json_type(j, '/kyc/verified') AS verified, json_type(j, '/tags') AS tags
  FROM newest),
typed AS (
  SELECT uid, j, kinds AS k,
         CASE WHEN created = 'OBJECT' AND day = 'VARCHAR' AND regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
              THEN TRY_CAST(rtrim(stamp, 'Z') AS TIMESTAMP) END AS created_at,
         CASE WHEN channel = 'VARCHAR' THEN json_extract_string(j, '/channel') END AS channel,
         CASE WHEN tier = 'VARCHAR' THEN json_extract_string(j, '/tier') END AS tier,
         CASE WHEN referrals IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '/referrals') AS BIGINT) END AS referrals,
         CASE WHEN kyc = 'OBJECT' AND level IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '/kyc/level') AS BIGINT) END AS kyc_level,
         CASE WHEN kyc = 'OBJECT' AND verified = 'BOOLEAN' THEN CAST(json_extract_string(j, '/kyc/verified') AS BOOLEAN) END AS kyc_verified,
         CASE WHEN tags = 'ARRAY' AND len(list_filter(CAST(json_extract(j, '/tags') AS JSON[]), lambda x: coalesce(json_type(x), '') <> 'VARCHAR')) = 0
              THEN CAST(json_extract(j, '/tags') AS VARCHAR[]) END AS tags,
         CASE WHEN notes = 'VARCHAR' THEN json_extract_string(j, '/notes') END AS notes
  FROM kinds)
SELECT uid, created_at, channel, tier, referrals, kyc_level, kyc_verified, tags, notes,
       list_filter([
         CASE WHEN k.channel <> 'NULL' AND channel IS NULL THEN 'channel' END,
         CASE WHEN k.created <> 'NULL' AND (k.created <> 'OBJECT' OR (coalesce(k.day, 'NULL') <> 'NULL' AND created_at IS NULL)) THEN 'createdAt' END,
         CASE WHEN k.kyc <> 'NULL' AND (k.kyc <> 'OBJECT' OR (coalesce(k.level, 'NULL') <> 'NULL' AND kyc_level IS NULL)
                                        OR (coalesce(k.verified, 'NULL') <> 'NULL' AND kyc_verified IS NULL)) THEN 'kyc' END,
         CASE WHEN k.notes <> 'NULL' AND notes IS NULL THEN 'notes' END,
         CASE WHEN k.referrals <> 'NULL' AND referrals IS NULL THEN 'referrals' END,
         CASE WHEN k.tags <> 'NULL' AND tags IS NULL THEN 'tags' END,
         CASE WHEN k.tier <> 'NULL' AND tier IS NULL THEN 'tier' END], lambda x: x IS NOT NULL) AS mistyped,
       list_sort(list_distinct(list_filter(json_keys(j), lambda x: x NOT IN ('_id', 'Uid', 'firstName', 'lastName', 'occupation', 'state',
         'channel', 'tier', 'notes', 'referrals', 'kyc', 'tags', 'createdAt')))) AS unmapped
FROM typed
