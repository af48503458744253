"""Structured Streaming jobs.

Orders can be updated at any age, so these jobs use no watermarks: late data is never dropped, and
results do not depend on arrival order or batch boundaries. Unbounded state is kept in tables
rather than in executor memory. Each `start_*` function returns the running query, which stops
after processing all available data unless a trigger interval is passed as `every`.
"""
