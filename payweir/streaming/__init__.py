"""Restartable Structured Streaming jobs that update tables incrementally.

By default late data is never dropped: results match the batch operators in any arrival order.
"""
