"""Safe division, deterministic random values and normal tail probabilities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_expression(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on null input or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or 0 on null input or division by zero."""
    return ratio_or_zero(as_column(numerator) * 100.0, denominator)


def percent_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null on null input or division by zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def random_bits(seed: int | str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer determined by the seed and the row's key columns.

    Unlike ``rand()``, the result is stable across task retries and repartitioning.
    """
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def random_fraction(seed: int | str, *key_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, *key_cols), 11) / float(2**53)


def two_sided_normal_tail(z: Column | str) -> Column:
    """Return ``P(|Z| > z)`` for a standard normal ``Z`` and ``z >= 0``, or 0 if below 1e-300.

    Spark has no error function, so this uses a Taylor series for small ``z`` and Laplace's
    continued fraction in the tail. Both are accurate to about twelve significant digits.
    """
    z = as_column(z)
    term_indices = F.sequence(F.lit(120), F.lit(1))
    twice_pdf = F.exp(-z * z / 2) * math.sqrt(2 / math.pi)
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    continued_fraction = F.aggregate(term_indices, z, lambda acc, k: z + k / acc)
    p_value = F.when(z < 2.5, 1 - twice_pdf * z * series).otherwise(
        twice_pdf / continued_fraction
    )
    return F.when(p_value < 1e-300, 0.0).otherwise(p_value)
