"""Integrity checks and repair jobs for the database constraints that Parquet does not enforce."""
