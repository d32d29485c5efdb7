"""Batch jobs that modify a feature store.

Every job validates its settings before writing, takes the run timestamp as an argument instead of
reading the system clock, and is idempotent, so it can be safely retried after a failure.
"""
