"""Validation jobs for the four tables' constraints, which Parquet does not enforce."""
