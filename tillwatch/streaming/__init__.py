"""Structured Streaming jobs over the live transaction feed.

Transactions can arrive arbitrarily late and be redelivered at any time. No job sets a watermark,
since that would drop late rows; each counts a transaction exactly once and can be resumed.
"""
