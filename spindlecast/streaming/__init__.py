"""Structured Streaming jobs over a `DailyFeed`.

Each job stores its checkpoint and state in `work_dir` and resumes from there on restart. By default it processes the
available data and stops; with `every="10 minutes"` it keeps running on that trigger interval. Results are independent
of micro-batch boundaries and of the order in which days are announced.
"""
