"""I/O for source tables, warehouse storage and scratch space."""
