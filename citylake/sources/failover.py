"""Read a table with failover across multiple storage locations."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

AUTO = "auto"

# Spark error conditions for a missing path and for a directory with no data files.
_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class MissingSourceError(FileNotFoundError):
    """Raised when the table is not found in any candidate source."""


@dataclass(frozen=True)
class LoadedTable:
    """A DataFrame and the name of the source it was loaded from."""

    source: str
    rows: DataFrame


def read_if_present(
    spark: SparkSession, path: str, format: str = "parquet"
) -> DataFrame | None:
    """Read the table at ``path``, or return None if it does not exist. A corrupt table still raises."""
    try:
        return spark.read.format(format).load(path)
    except AnalysisException as error:
        if error.getCondition() in _MISSING_TABLE_ERRORS:
            return None
        raise


def load_table(
    spark: SparkSession,
    sources: Mapping[str, str],
    requested_source: str = AUTO,
    format: str = "parquet",
) -> LoadedTable:
    """Load a table from the requested source. With 'auto', use the first of ``sources`` (name to path) that has it.

    An explicitly named source has no fallback, and missing data is never replaced with synthetic rows.
    """
    if requested_source != AUTO and requested_source not in sources:
        raise ValueError(
            f"unknown source {requested_source!r}; choose from {', '.join([AUTO, *sources])}"
        )
    candidates = list(sources) if requested_source == AUTO else [requested_source]
    for name in candidates:
        df = read_if_present(spark, sources[name], format)
        if df is not None:
            logger.info("loading from source %s at %s", name, sources[name])
            return LoadedTable(name, df)
    raise MissingSourceError(
        "no table at " + ", ".join(f"{name} ({sources[name]})" for name in candidates)
    )
