"""Cleansing and profiling of the raw feed before loading."""
