"""DataFrame operators: latest image per key, keyed merges, change capture, data tests."""
