"""Data quality checks: reconciliation, integrity, profiling and load monitoring."""
