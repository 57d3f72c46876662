"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark: ledgers can be corrected years later, so late data must never be dropped.
"""
