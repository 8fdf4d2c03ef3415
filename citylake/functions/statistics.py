"""Statistical functions that return null instead of raising when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, stddev_pop, try_divide, when

from citylake.functions.columns import ColumnOrName


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``: exactly 100 if they are equal, and null if ``total`` is 0."""
    return try_divide(part, total) * 100


def correlation(x: ColumnOrName, y: ColumnOrName, min_rows: int = 3) -> Column:
    """Aggregate function: return the Pearson correlation of two columns, which must not contain nulls.

    Returns null if there are fewer than ``min_rows`` rows or either column is constant.
    """
    is_defined = (
        (count("*") >= min_rows) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
