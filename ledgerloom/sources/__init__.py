"""Reading sources and warehouse tables, and writing tables."""
