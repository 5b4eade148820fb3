-- The user dimension.
-- include documents
-- include models
SELECT * FROM dim_users
