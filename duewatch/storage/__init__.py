"""Storage layer: per-run scratch space and Parquet tables with atomic commits."""
