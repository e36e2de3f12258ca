"""Storage for results: output tables, incrementally updated tables and scratch space."""
