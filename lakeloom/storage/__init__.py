"""Storage layer: Parquet tables with atomic commits, and the control table of high-water marks."""
