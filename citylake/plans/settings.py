"""Default settings for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from citylake.operators.series import TimeRange
from citylake.scratch import new_scratch_path
from citylake.storage.warehouse import Warehouse

# The reporting month, and a fixed reference time within it to keep results reproducible.
PERIOD = "2025-10"
REFERENCE_TIME = datetime(2025, 10, 30, 6)

# The currency and country to select from the multi-series downloads, and the rule suites used to quarantine trips.
CURRENCY = "QZA"
COUNTRY = "X57"
QUARANTINE_SUITES = ("money", "route")

# Models are trained on this date range and evaluated on later data.
TRAINING_PERIOD = TimeRange(datetime(2025, 10, 1), datetime(2025, 10, 25))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory, for queries that write tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
