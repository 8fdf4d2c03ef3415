"""Sinks for JSON documents."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, regexp_replace, substring, when, xxhash64

from citylake.functions.columns import ColumnOrName, as_column
from citylake.storage.files import HadoopPath

logger = logging.getLogger(__name__)

_MAX_LABEL_LENGTH = 100


@dataclass(frozen=True)
class StoredDocument:
    """The output paths of a document. ``mirror_path`` is None if mirroring was not requested or failed."""

    path: str
    mirror_path: str | None


def write_document(
    text: str, name: str, output_dir: HadoopPath, mirror: HadoopPath | None = None
) -> StoredDocument:
    """Write a document as a single file and copy it to the mirror, if any. Mirror failures are logged, not raised."""
    (output_dir / name).write_text(text)
    mirror_path = None
    if mirror is not None:
        try:
            (mirror / name).write_text(text)
            mirror_path = (mirror / name).path
        except OSError as error:
            logger.warning("%s was not mirrored: %s", name, error)
    return StoredDocument((output_dir / name).path, mirror_path)


def _sanitize_folder_name(name: Column) -> Column:
    """Return the name if it is safe on all file systems, otherwise sanitize it and add a hash to avoid collisions."""
    safe = substring(regexp_replace(name, "[^A-Za-z0-9_-]", "_"), 1, _MAX_LABEL_LENGTH)
    return when((safe == name) & (name != ""), name).otherwise(
        concat_ws("-", safe, F.hex(xxhash64(name)))
    )


def write_documents(
    df: DataFrame, name: ColumnOrName, text: ColumnOrName, output_dir: str
) -> None:
    """Write each row's JSON text to its own ``report=<name>`` partition, overwriting reports with the same name."""
    documents = df.select(
        _sanitize_folder_name(as_column(name)).alias("report"),
        as_column(text).alias("document"),
    )
    documents.write.partitionBy("report").save(
        output_dir, format="text", mode="overwrite", partitionOverwriteMode="DYNAMIC"
    )
