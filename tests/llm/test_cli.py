"""End-to-end tests for the corpus CLI commands."""

from itertools import count

import pytest

from citylake.llm.cli import main
from citylake.llm.corpus import BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS, PAGES
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def stored(table, tmp_path):
    """Return a helper that writes rows as a corpus table in a new directory and returns that directory."""
    counter = count()

    def write_table(source, *rows):
        input_dir = tmp_path / f"input-{next(counter)}"
        table(source.schema, *rows).coalesce(1).write.parquet(
            str(input_dir / source.name)
        )
        return input_dir

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command and reads its output from ``output-<number>/documents``."""
    counter = count()

    def run_command(command, input_dir, *options):
        output_path = tmp_path / f"output-{next(counter)}" / DOCUMENTS.name
        main(
            [
                *map(
                    str,
                    (command, "--input", input_dir, "--output", output_path, *options),
                )
            ]
        )
        return spark.read.parquet(str(output_path))

    return run_command


def documents(*texts):
    return [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]


def test_commands_can_be_chained(run, stored, tmp_path):
    # This is a dummy password for testing.
    texts = [
        "Log in with password: hunter22",
        "Log in with password: hunter22",
        "How deep is the lake?",
    ]
    pages = [
        (page_id, "https://example.com/a", f"<nav>Menu</nav><p>{text}")
        for page_id, text in enumerate(texts)
    ]
    run("extract", stored(PAGES, *pages))
    run("deduplicate", tmp_path / "output-0")
    run(
        "decontaminate",
        tmp_path / "output-1",
        "--benchmark",
        stored(BENCHMARK, (1, "how deep is the lake")),
    )
    redacted_df = run("redact", tmp_path / "output-2", "--ledger", tmp_path / "ledger")
    assert collect_rows(redacted_df) == [
        (0, "Log in with [SECRET]", None, "example.com", 20)
    ]


def test_reports_languages_licenses_and_repeats(run, stored):
    input_dir = stored(
        DOCUMENTS, *documents("under the MIT license", "also under the MIT license")
    )
    assert collect_rows(run("languages", input_dir), "lang_pred") == [("en",)] * 2
    assert collect_rows(run("licenses", input_dir), "labels") == [(["mit"],)] * 2
    assert_rows_equal(
        run("cut-repeats", input_dir, "--window-words", 4).select(
            "doc_id", "n_removed"
        ),
        [(0, 0), (1, 4)],
    )


def test_count_tokens_applies_snapshot_changes_idempotently(run, stored, tmp_path):
    old_dir = stored(DOCUMENTS, *documents("a b", "c"))
    new_dir = stored(DOCUMENTS, *documents("a b", "c d e"))
    run("count-tokens", old_dir, "--rollup", tmp_path / "rollup", "--batch", "first")
    for _ in range(2):
        totals_df = run(
            "count-tokens",
            new_dir,
            "--rollup",
            tmp_path / "rollup",
            "--batch",
            "second",
            "--previous",
            old_dir,
        )
        assert collect_rows(totals_df, "n_documents", "n_tokens") == [(2, 5)]


def test_packs_documents_and_conversations(run, stored):
    packed_df = run("pack", stored(DOCUMENTS, *documents("a b", "c")), "--tokens", 6)
    assert collect_rows(packed_df, "segment_ids") == [([1, 1, 1, 2, 2, 0],)]
    # These chat turns are synthetic test data.
    conversations_dir = stored(
        CONVERSATIONS, (1, 0, "user", "a"), (1, 1, "assistant", "b")
    )
    packed_df = run("pack", conversations_dir, "--conversations", "--tokens", 5)
    assert collect_rows(packed_df, "loss_mask") == [
        ([False, False, True, True, False],)
    ]


def test_finds_nearest_neighbours(run, stored):
    vectors_dir = stored(EMBEDDINGS, (1, [1.0, 0.0]), (2, [0.0, 1.0]))
    queries_dir = stored(EMBEDDINGS, (9, [0.0, 3.0]))
    assert collect_rows(
        run("neighbours", vectors_dir, "--queries", queries_dir, "--count", 1)
    ) == [(9, 1, 2, 1.0)]


def test_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept").write_text("old")
    with pytest.raises(SystemExit):
        main(["licenses", "--input", str(tmp_path), "--output", str(tmp_path)])
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
