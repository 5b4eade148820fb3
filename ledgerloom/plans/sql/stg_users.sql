-- Staged users.
-- include documents
-- include models
SELECT * FROM stg_users
