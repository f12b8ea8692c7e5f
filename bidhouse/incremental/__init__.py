"""Incremental jobs that apply feed deliveries to stored tables without a full rebuild.

Each job is idempotent and can be safely rerun after an interruption at any point.
A delivery is all of a feed's records with the same `delivered_on`. It may arrive in parts: a job
tracks the delivery's record count and reprocesses it when the count increases.
"""
