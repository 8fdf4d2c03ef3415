"""Exact sums and means for amounts with at most two decimal places.

Floating-point sums depend on row order, so a mean that falls on half a cent would round nondeterministically.
These functions scale amounts to integer hundredths before summing. A double represents integers exactly up to
2**53, or 90 trillion dollars per sum. Unlike a bigint it does not overflow on a single extreme outlier, and unlike
a high-precision decimal it takes only one CPU instruction to add.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

from citylake.functions.columns import ColumnOrName, as_column

# At or above this magnitude, adjacent doubles are more than 0.01 apart, so rounding to two decimals is a no-op.
_HUNDREDTHS_PRECISION_LIMIT = 2.0**46


def hundredths(amount: ColumnOrName) -> Column:
    """Scale an amount by 100 and round it to the nearest integer, returned as a double."""
    return rint(as_column(amount) * 100.0)


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum regardless of row order, or null if there are no values."""
    return F.sum(hundredths(amount)) / 100


def exact_mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return the unrounded mean regardless of row order, or null if there are no values."""
    return try_divide(F.sum(hundredths(amount)), F.count(amount) * 100)


def rounded_quotient(
    total_hundredths: ColumnOrName, count: ColumnOrName, places: int = 2
) -> Column:
    """Divide a sum of hundredths by a count, returning the original units rounded to ``places`` decimals (at most 2).

    Ties round away from zero. The quotient is scaled and rounded to an integer, so that ties are exact in binary.
    """
    return (
        F.round(try_divide(total_hundredths, as_column(count) * 10 ** (2 - places)))
        / 10**places
    )


def rounded_mean(amount: ColumnOrName, places: int = 2) -> Column:
    """Aggregate function: return the exact mean, rounded once with ties away from zero."""
    return rounded_quotient(F.sum(hundredths(amount)), F.count(amount), places)


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round a double to two decimals like Python's ``round``: half to even, based on the exact binary value.

    Spark's ``round`` uses the decimal string representation, so it rounds 2.675 (stored as 2.67499...) to 2.68.
    """
    value = as_column(value)
    scaled = value * 100
    # Recover the product's rounding error. Each step is exact because 100 = 64 + 32 + 4 and the terms nearly cancel.
    rounding_error = value * 64 - scaled + value * 32 + value * 4
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    correction = when(is_apparent_tie, signum(rounding_error) / 2).otherwise(0.0)
    return when(
        F.abs(value) < _HUNDREDTHS_PRECISION_LIMIT, rint(scaled + correction) / 100
    ).otherwise(value)
