import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from citylake.operators.series import TimeRange, points, records_to_samples
from citylake.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    materialize,
    new_scratch_path,
)
from citylake.storage.documents import write_documents
from citylake.storage.merging import MergedTable
from citylake.storage.series_store import SeriesTags
from citylake.storage.warehouse import GOLD
from tests.builders import NOON, make_gauge_record, weather_records
from tests.support import assert_rows_equal, collect_rows, stopped_at_rename

COUNT_SCHEMA = "key string, total bigint, part int"


@pytest.fixture
def counts(folder):
    """Return a table that sums totals on merge, so that a batch applied twice is detectable."""

    def sum_totals(df):
        return df.groupBy("key", "part").agg(F.sum("total").alias("total"))

    return MergedTable(folder / "counts", COUNT_SCHEMA, ["part"], sum_totals)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_rows_and_schema(warehouse, table, table_format):
    warehouse = replace(warehouse, format=table_format)
    assert (
        warehouse.replace(
            GOLD, "T", table("a int, b int", (1, 1), (2, 2)), partition_by=["b"]
        ).count()
        == 2
    )
    assert warehouse.load(GOLD, {"T": table("c string")}) == {"T": 0}
    stored_df = warehouse.read(GOLD, "T")
    assert stored_df.dtypes == [("c", "string")]
    assert stored_df.isEmpty()


@pytest.mark.parametrize(("rename", "stored"), [(1, "old"), (2, "new"), (3, "new")])
def test_replace_is_atomic_when_interrupted(warehouse, table, rename, stored):
    warehouse.replace(GOLD, "T", table("a string", ["old"]))
    with stopped_at_rename(rename):
        warehouse.replace(GOLD, "T", table("a string", ["new"]))
    assert collect_rows(warehouse.read(GOLD, "T")) == [(stored,)]


def test_iteration_checkpointer_retains_only_last_two_checkpoints(spark):
    checkpointer = IterationCheckpointer("numbers")
    files = [checkpointer.advance(spark.range(1)).inputFiles()[0] for _ in range(3)]
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [
        False,
        True,
        True,
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_merge_upserts_idempotently_and_rewrites_only_affected_partitions(
    counts, table
):
    assert counts.read().isEmpty()
    assert counts.merge(
        table(COUNT_SCHEMA, ("a", 1, 1), ("b", 1, 2), (None, 1, None)), "first/of two"
    )
    unaffected_files = [file for file in counts.read().inputFiles() if "part=2" in file]
    changes = table(COUNT_SCHEMA, ("a", 2, 1), ("c", 5, 1), (None, 1, None))
    assert counts.merge(changes, "second")
    assert not counts.merge(changes, "second")
    assert counts.merge(table(COUNT_SCHEMA), "empty")
    assert_rows_equal(
        counts.read(), [("a", 3, 1), ("c", 5, 1), ("b", 1, 2), (None, 2, None)]
    )
    assert unaffected_files == [
        file for file in counts.read().inputFiles() if "part=2" in file
    ]


@pytest.mark.parametrize("rename", [1, 2, 3, 4, 6])
def test_interrupted_merge_is_applied_exactly_once_after_retry(counts, table, rename):
    counts.merge(table(COUNT_SCHEMA, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2)), "first")
    second_batch = table(COUNT_SCHEMA, ("a", 10, 1), ("c", 10, 2))
    with stopped_at_rename(rename):
        counts.merge(second_batch, "second")

    counts.merge(table(COUNT_SCHEMA, ("a", 100, 1)), "third")
    counts.merge(second_batch, "second")
    assert_rows_equal(counts.read(), [("a", 111, 1), ("b", 1, 1), ("c", 11, 2)])


def test_merge_rejects_table_with_incompatible_layout(counts, table):
    table(COUNT_SCHEMA, ("a", 1, 1)).write.parquet(counts.location.path)
    with pytest.raises(FileExistsError):
        counts.merge(table(COUNT_SCHEMA, ("a", 1, 1)), "first")


def test_stale_or_replayed_upsert_does_not_overwrite_newer_values(store):
    older_samples = records_to_samples(
        weather_records(
            make_gauge_record(1, NOON, 10.0, 50.0),
            make_gauge_record(2, NOON - timedelta(days=1), 3.0),
        )
    )
    for samples in (
        older_samples,
        records_to_samples(weather_records(make_gauge_record(3, NOON, 12.0))),
        older_samples,
    ):
        store.upsert(samples)
    assert_rows_equal(
        points(store.read(TimeRange(NOON, NOON + timedelta(days=1)))),
        [
            ("Pier", "temperature_c", NOON, 12.0, 3),
            ("Pier", "humidity_pct", NOON, 50.0, 1),
        ],
    )


def test_upsert_appends_only_incoming_rows_and_compaction_preserves_results(
    spark, store
):
    store.upsert(
        records_to_samples(
            weather_records(
                *(make_gauge_record(n, NOON, 1.0, location=f"L{n}") for n in range(50))
            )
        )
    )
    files_before = set(store.read().inputFiles())
    store.upsert(
        records_to_samples(
            weather_records(make_gauge_record(99, NOON, 2.0, location="L7"))
        )
    )
    files_after = set(store.read().inputFiles())
    expected_rows = collect_rows(store.read())
    assert files_before < files_after
    assert spark.read.parquet(*map(unquote, files_after - files_before)).count() == 1

    assert store.log.compact() == []
    with stopped_at_rename(3):
        store.log.compact(min_files=2)
    assert_rows_equal(store.read(), expected_rows)
    assert store.log.compact(min_files=2) == ["20251015"]
    assert_rows_equal(store.read(), expected_rows)
    assert spark.read.parquet(store.location.path).count() == 50


def test_feeds_with_shared_root_are_partitioned_by_tags(spark, store):
    other_store = replace(store, tags=SeriesTags("roof", "Port A/B", "manual"))
    store.upsert(records_to_samples(weather_records(make_gauge_record(1, NOON, 10.0))))
    other_store.upsert(
        records_to_samples(weather_records(make_gauge_record(3, NOON, 20.0)))
    )
    other_store.upsert(
        records_to_samples(weather_records(make_gauge_record(2, NOON, 15.0)))
    )
    assert [
        collect_rows(feed.read(), "temperature_c") for feed in (store, other_store)
    ] == [[(10.0,)], [(20.0,)]]
    other_store.log.compact(min_files=2)
    assert_rows_equal(
        spark.read.parquet(store.root.path).select(
            "measurement", "city", "source", "temperature_c"
        ),
        [
            ("city_weather", "New York", "gauges", 10.0),
            ("roof", "Port A/B", "manual", 20.0),
        ],
    )


def test_write_documents_creates_one_partition_per_name(table, tmp_path):
    names = ["plain", "N/A", "N A", "", "é", "x" * 400]
    df = table(
        "name string, text string", *((name, json.dumps(name)) for name in names)
    )
    write_documents(df, "name", "text", str(tmp_path))
    files = list(Path(tmp_path).glob("report=*/part-*"))
    assert sorted(json.loads(file.read_text()) for file in files) == sorted(names)
    assert len({file.parent for file in files}) == len(names)
