"""Binning of numeric values into labeled bands, such as gauge colors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from citylake.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Labeled ranges: ``steps`` maps inclusive lower bounds to labels; ``lowest`` labels values below all bounds."""

    lowest: str
    steps: Mapping[float, str]

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the band containing the value, or null if the value is null."""
        value = as_column(value)
        label = when(value.isNull(), None)
        for lower_bound in sorted(self.steps, reverse=True):
            label = label.when(value >= lower_bound, self.steps[lower_bound])
        return label.otherwise(self.lowest)
