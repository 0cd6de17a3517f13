"""Structured Streaming jobs that keep the totals and the sync up to date.

Each class is a job that accepts any streaming DataFrame, and each ``stream_*`` function replays
landed tables through one. Results do not depend on micro-batch boundaries, arrival order or
restarts. Late rows are never dropped, because a time entry counts whenever it arrives.
"""
