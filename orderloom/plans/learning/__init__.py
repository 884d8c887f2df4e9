"""Models trained on the stored tables.

Per-supplier and per-item parameters are held in DataFrames and joined rather than kept in a vector,
so the number of suppliers and items is not limited by a single machine's memory.
"""
