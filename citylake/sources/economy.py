"""Parse downloaded GDP pages and exchange rate files into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_csv,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    split,
    when,
)

from citylake.frames import with_column_no_pushdown
from citylake.functions.parsing import parse_date, parse_number
from citylake.sources.payloads import with_parsed_payload

GDP_RECORDS_SCHEMA = """array<struct<
    indicator: struct<id: string, value: string>, country: struct<id: string>,
    countryiso3code: string, date: string, value: double>>"""
FX_CSV_SCHEMA = """key string, freq string, currency string, currency_denom string, title string,
    time_period string, obs_value string, obs_status string"""


def parse_gdp_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per GDP record from pages whose payload is a JSON array ``[metadata, records]``."""
    # The two elements have different types, so read both as strings and then parse the second separately.
    records_json = get("document", 1)
    records = from_json(
        when(records_json.startswith("["), records_json), GDP_RECORDS_SCHEMA
    )
    parsed_df = with_parsed_payload(pages_df, "array<string>")
    return parsed_df.select(
        "page_id", posexplode(records).alias("record_pos", "record")
    ).select(
        "page_id",
        "record_pos",
        "record.country.id",
        "record.countryiso3code",
        "record.date",
        "record.value",
        col("record.indicator.id").alias("indicator_id"),
        col("record.indicator.value").alias("indicator_value"),
    )


def parse_fx_observations(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV line that has eight fields and a valid date. Other lines are skipped."""
    lines_df = files_df.select(
        "file_id", explode(split("body", r"\r?\n")).alias("line")
    )
    parsed_line = from_csv(
        "line",
        f"{FX_CSV_SCHEMA}, corrupt string",
        {"escape": '"', "columnNameOfCorruptRecord": "corrupt"},
    )
    fields_df = with_column_no_pushdown(lines_df, "fields", parsed_line).select(
        "file_id", "fields.*"
    )
    observation_date = parse_date("time_period")
    return fields_df.filter(isnull("corrupt") & observation_date.isNotNull()).select(
        "file_id",
        observation_date.alias("time_period"),
        parse_number("obs_value").alias("obs_value"),
        coalesce("freq", lit("")).alias("freq"),
        coalesce("currency", lit("")).alias("currency"),
    )
