"""Fixtures for small synthetic corpora."""

import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def docs(table):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs.

    Extra columns deliberately collide with the operators' internal column names.
    """
    colliding_cols = "version string, spans string, blob string, row string, scan string, findings string, size string"
    return lambda *rows: table(
        f"doc_id long, text string, {colliding_cols}",
        *((*row, *"abcdefg") for row in rows),
    )


@pytest.fixture
def prose():
    """Return a factory for lists of random words, seeded for reproducibility."""
    rng = random.Random(7)
    return lambda count, vocabulary=10**6: [
        f"w{rng.randrange(vocabulary)}" for _ in range(count)
    ]


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
