"""Exact, skew-resistant primitives that stay parallel when most rows share one key or value.

They contain no payment logic. Each replaces a Spark idiom that would put an unbounded group
into one task: a window over a key, ``percentile``, a join on a hot key, a very large ``limit``.
"""
