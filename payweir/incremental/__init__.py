"""Incrementally updated tables that handle late, duplicate and out-of-order changes.

Merges are idempotent and order-independent: the same changes produce the same final table
regardless of how they are batched, how often they are replayed or where a run is interrupted.
"""
