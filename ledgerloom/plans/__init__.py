"""Jobs and models of the savings warehouse, composed from the operators."""
