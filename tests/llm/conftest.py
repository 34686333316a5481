from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablecraft.sources.tables import create_small_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *"row _row Rank gone found earlier line position site host spans score fingerprint".split(),
    *"length start ids lane word toxic held_out measured _salt _hot a.b".split(),
]

# The email address and password are fake test data.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t\r\n", ""),
    (4, "One", "a"),
    (5, "Twice the same row, ann@example.org", "b"),
    (5, "Twice the same row, ann@example.org", "b"),
    (6, "One id, first text", "b"),
    (6, "One id, second text password=0123456789abcdef", "c"),
    (None, "No id at all, but some words", "c"),
    (None, None, None),
    (
        -7,
        "Ünï 😀 İ ſ 中文\u00a0x\u2028y \ufeff e\u0301 <|endoftext|> it's 12.5%\x00!",
        "c",
    ),
    (2**62, " ".join(f"w{i % 7919}" for i in range(60_000)), "d"),
    (8, "x" * 30_000 + " " + "7" * 30_000, "d"),
]


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a DataFrame factory taking ``(doc_id, text, source)`` rows or auto-numbered texts."""

    def create_corpus(*rows):
        full_rows = [
            row if isinstance(row, tuple) else (i, row, "a")
            for i, row in enumerate(rows)
        ]
        return create_small_dataframe(
            spark, full_rows, "doc_id bigint, text string, source string"
        )

    return create_corpus


@pytest.fixture(scope="session")
def odd_corpus(corpus):
    """Edge cases: nulls, empty and huge texts, duplicate rows and IDs, conflicting column names."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return corpus(*EDGE_CASE_ROWS).selectExpr(
        "*", *extra_columns, "map('k', 1) AS meta"
    )


@pytest.fixture(scope="session")
def records(data_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
