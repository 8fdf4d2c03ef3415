"""Test that incrementally maintained token totals match a full recount."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citylake.llm import queries
from citylake.llm.token_rollup import (
    TokenRollup,
    diff_snapshots,
    count_tokens,
    deletes,
    build_insert_changes,
    build_update_changes,
)
from citylake.llm.tokenizing import Encoder
from citylake.storage.files import HadoopPath
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def rollup(folder):
    return TokenRollup(folder / "rollup")


@pytest.fixture
def counts(table):
    return lambda *rows: table(
        "source string, lang string, tokenizer string, n_tokens long, n_bytes long",
        *rows,
    )


def test_applies_inserts_updates_and_deletes_exactly_once(rollup, counts):
    web = ("web", "en", "v1", 10, 40)
    unknown = (None, None, "v1", None, 0)
    book = ("books", "en", "v1", 7, 30)
    assert rollup.commit(
        "first/load", build_insert_changes(counts(web, web, unknown, book))
    )
    assert rollup.commit(
        "recount",
        build_update_changes(counts(web), counts(("web", "de", "v2", 12, 40))),
    )
    assert rollup.commit("takedown", deletes(counts(book)))
    assert not rollup.commit(
        "first/load", build_insert_changes(counts(web, web, unknown, book))
    )
    assert rollup.commit("nothing", build_insert_changes(counts()))
    assert rollup.batches() == ["first/load", "recount", "takedown", "nothing"]
    expected = [
        ("web", "en", "v1", 1, 10, 40),
        ("web", "de", "v2", 1, 12, 40),
        (None, None, "v1", 1, 0, 0),
    ]
    assert_rows_equal(rollup.totals(), expected)
    assert ("web", "en", "v1", 2, 20, 80) in collect_rows(
        rollup.totals(after="first/load")
    )


def test_interrupted_commit_or_excess_deletes_leave_totals_unchanged(
    rollup, counts, monkeypatch
):
    def fail_move(*_):
        raise OSError("stopped")

    row = ("web", "en", "v1", 10, 40)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopPath, "move_to", fail_move)
        rollup.commit("load", build_insert_changes(counts(row)))
    assert collect_rows(rollup.totals()) == []
    assert rollup.commit("load", build_insert_changes(counts(row)))
    with pytest.raises(ValueError, match="never inserted"):
        rollup.commit("too much", deletes(counts(row, row)))
    assert collect_rows(rollup.totals()) == [("web", "en", "v1", 1, 10, 40)]


def test_snapshot_diff_matches_full_recount_and_skips_unchanged_rows(
    table, folder, rollup
):
    schema = "doc_id long, text string, source string, lang string, digest string"
    encoders = [Encoder.load(queries.TRAINING_TOKENIZER)]
    unchanged = [(1, "stays", "web", "en"), (None, None, None, None)]
    duplicate = (2, "twice", "web", "en")
    old_rows = [
        *unchanged,
        duplicate,
        duplicate,
        (3, "short", "web", "en"),
        (4, "gone", "books", "en"),
        (5, "moved", "de", None),
    ]
    new_rows = [
        *unchanged,
        duplicate,
        (3, "now much longer", "web", "en"),
        (5, "moved", None, "de"),
        (6, "", "news", "fr"),
    ]
    old_df, new_df = (
        table(schema, *((*row, "x") for row in rows)) for rows in (old_rows, new_rows)
    )
    changes_df = diff_snapshots(old_df, new_df, encoders)
    recount = TokenRollup(folder / "recount")
    assert_rows_equal(changes_df.groupBy("sign").count(), [(-1, 5), (1, 4)])
    rollup.commit("first", diff_snapshots(table(schema), old_df, encoders))
    rollup.commit("second", changes_df)
    recount.commit("all", build_insert_changes(count_tokens(new_df, encoders)))
    assert_rows_equal(rollup.totals(), recount.totals())


def test_count_tokens_handles_edge_cases(table):
    schema = "doc_id long, text string, source string, lang string, n_tokens string"
    encoders = [Encoder.load(queries.TRAINING_TOKENIZER)]
    rows = [
        (None, None, None, None, "x"),
        (1, "", "s", "en", "x"),
        *[(2, " word" * 300_000, "s", "en", "x")] * 2,
    ]
    counts_df = count_tokens(table(schema, *rows), encoders).select(
        "doc_id", "n_tokens", "n_bytes"
    )
    assert_rows_equal(
        counts_df, [(None, 0, 0), (1, 0, 0), *[(2, 300_000, 1_500_000)] * 2]
    )
    assert collect_rows(count_tokens(table(schema), encoders)) == []


def test_sample_corpus_totals_match_reference_tokenizers(
    spark, data_dir, sample_documents
):
    totals = defaultdict(lambda: np.zeros(3, int))
    for name in queries.COUNTED_TOKENIZERS:
        tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
        version = Encoder.load(name).version
        for row in sample_documents:
            n_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False))
            totals[row["source"], row["lang"], version] += (
                1,
                n_tokens,
                len(row["text"].encode()),
            )
    assert_rows_equal(
        queries.token_totals(spark, data_dir),
        [(*key, *sums.tolist()) for key, sums in totals.items()],
    )
