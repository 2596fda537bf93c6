"""Arithmetic on monetary amounts, which are stored as doubles with at most two decimal places.

Amounts are summed in whole cents. Integer values add without rounding error, so totals do not
depend on the order in which partitions or batches are merged, and a mean that equals a threshold
compares the same way in every run. Above 9e13, doubles lose cent precision and sums are subject
to normal floating-point rounding.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from payweir.functions.numeric import as_column


def to_cents(amount: Column | str) -> Column:
    """Convert the amount to cents, as an integer-valued double."""
    return F.rint(as_column(amount) * 100)


def total(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts in a group, or 0 if there are none."""
    return F.coalesce(F.sum(to_cents(amount)) / 100, F.lit(0.0))


def mean(amount: Column | str) -> Column:
    """Return the mean of the non-null amounts in a group, or null if there are none."""
    return F.try_divide(F.sum(to_cents(amount)), F.count(amount) * 100)


def exact_stddev(amount: Column | str) -> Column:
    """Return the sample standard deviation of the amounts in a group.

    The result is null for fewer than two amounts and 0 if all amounts are equal. Exact decimal
    sums keep model features deterministic across runs. Falls back to floating-point
    ``stddev_samp`` if the squared amounts overflow the decimal type.
    """
    count = F.count(amount)
    cents = to_cents(amount).try_cast("bigint").try_cast("decimal(18,0)")
    sum_cents = F.try_sum(cents)
    sum_squares = F.try_sum(cents * cents)
    # Centre on the integer part of the mean to avoid the naive formula's catastrophic cancellation.
    int_mean = F.call_function("div", sum_cents, count)
    remainder = sum_cents % count
    centred_squares = (sum_squares - int_mean * (sum_cents + remainder)).cast("double")
    stddev = F.sqrt((centred_squares - F.pow(remainder, 2) / count) / (count - 1)) / 100
    return (
        F.when(count < 2, None)
        .when(F.min(amount) == F.max(amount), 0.0)
        .when((F.count(cents) == count) & sum_squares.isNotNull(), stddev)
        .otherwise(F.stddev_samp(amount))
    )


def percentage_rounded_up(amount: Column | str, percent: float) -> Column:
    """Return the given percentage of ``amount``, rounded up to the nearest cent."""
    amount = as_column(amount)
    share_cents = F.try_multiply(
        amount.try_cast("decimal(34,2)"), F.lit(Decimal(str(percent)))
    )
    rounded = F.ceil(share_cents) * F.lit(Decimal("0.01"))
    return F.coalesce(rounded.cast("double"), amount * (percent / 100))
