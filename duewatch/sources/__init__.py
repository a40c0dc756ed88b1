"""Source table schemas and utilities for reading, loading and profiling the tables."""
