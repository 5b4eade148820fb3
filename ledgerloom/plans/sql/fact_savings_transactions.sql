-- The transaction fact built in full.
-- include documents
-- include models
SELECT * FROM fact
