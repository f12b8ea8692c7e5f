"""Structured Streaming jobs that update tables as feed data arrives.

None uses a watermark: transactions can arrive months late or be dated years in the future, so any
watermark would drop rows.
"""
