"""I/O for snapshot files, stores, published tables and scratch space."""
