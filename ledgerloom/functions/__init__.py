"""Column expressions used by the models, syncs and reports."""
