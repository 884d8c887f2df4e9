"""Incremental loading: merging a batch of updates into the stored tables."""
