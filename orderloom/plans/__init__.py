"""Batch pipelines, with one package per subject area.

In each package, ``jobs`` writes results to an output directory, ``queries`` computes them from a data
directory, and ``sql`` holds the equivalent DuckDB SQL. The other modules contain DataFrame transformations.
"""
