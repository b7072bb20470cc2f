"""Data quality jobs: individual contract steps, validation, audits and profiling."""
