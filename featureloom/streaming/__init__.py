"""Structured Streaming jobs. Each `start_*` function returns the running query.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""
