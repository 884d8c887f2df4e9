"""Structured Streaming jobs for the update feed.

Updates can be duplicated and arrive arbitrarily late, so no job uses a watermark, which would drop
late data. Results do not depend on arrival order, batch boundaries or restarts.

Each job has a ``start_...`` function that returns the running query and stores its checkpoint and
tables in one folder, and a ``read_...`` function that reads the current results from that folder.
"""
