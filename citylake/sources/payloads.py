"""Strict parsing of landed JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

HTTP_OK = 200

_STRING_ARRAY_TYPE = "array<string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_successful_response() -> Column:
    """Return a predicate matching successful responses. A failed response may still have a valid-looking body."""
    return col("http_status") == HTTP_OK


def with_parsed_payload(
    pages: DataFrame, document_type: str, *, keep_unreadable: bool = False
) -> DataFrame:
    """Parse ``payload`` into a ``document`` column, requiring exactly one valid JSON value of ``document_type``.

    The type must be a struct or an array of strings. Malformed pages are dropped, or kept with a null document if
    ``keep_unreadable`` is set.
    """
    # ``from_json`` ignores anything after the first value, so wrap the payload in an array between two sentinels.
    # They contain the payload's hash, so it cannot forge them. If they parse first and third, it is a single value.
    checksum = xxhash64("payload").cast("string")
    if document_type == _STRING_ARRAY_TYPE:
        element_type = _STRING_ARRAY_TYPE
        sentinel = concat(lit('["'), checksum, lit('"]'))
        checksums = expr("transform(envelope.content, texts -> get(texts, 0))")
    else:
        fields_ddl = document_type.strip().removeprefix("struct<").removesuffix(">")
        element_type = f"struct<{fields_ddl}{', ' if fields_ddl else ''}_seal: string>"
        sentinel = concat(lit('{"_seal":"'), checksum, lit('"}'))
        checksums = col("envelope.content._seal")
    wrapped_json = concat(
        lit('{"content":['),
        sentinel,
        lit(","),
        "payload",
        lit(","),
        sentinel,
        lit("]}"),
    )
    envelope = from_json(
        wrapped_json,
        f"content array<{element_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = (
        (size(checksums) == 3)
        & (get(checksums, 0) == checksum)
        & (get(checksums, 2) == checksum)
    )
    # Explode the single value instead of filtering, so the optimizer cannot copy the parse into downstream predicates.
    explode_fn = explode_outer if keep_unreadable else explode
    document = explode_fn(
        when(
            is_single_value & isnull("envelope.corrupt"),
            F.slice("envelope.content", 2, 1),
        )
    )
    return pages.withColumn("envelope", envelope).select(
        *pages.columns, document.alias("document")
    )
