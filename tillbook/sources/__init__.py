"""Storage I/O: feed files, stored tables and scratch space."""
