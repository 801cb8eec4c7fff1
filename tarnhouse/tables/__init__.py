"""Versioned Parquet tables, addressed by storage path or by catalog name."""
