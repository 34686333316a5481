import csv
import re
from pathlib import Path

import pytest

from tablecraft.operators import reshape
from tablecraft.operators.significance import chi_square_test
from tests.support import assert_rows_equal, get_physical_plan


def test_one_hot_sorts_levels_and_encodes_null_as_zeros(table):
    df = table("id int, c string", (1, "b"), (2, "a.1"), (3, None))
    encoded, indicator_columns = reshape.one_hot(df, ["c"])
    assert indicator_columns == {"c": ["c_a.1", "c_b"]}
    assert_rows_equal(encoded, [(1, 0, 1), (2, 1, 0), (3, 0, 0)])
    assert reshape.one_hot(df, ["c"], drop_first=True)[0].columns == ["id", "c_b"]


def test_pivot_sum_levels_are_case_sensitive(table):
    rows = [(1, "mug", 2), (1, "mug", -3), (1, "MUG", None), (2, "ID", 5), (2, "", 1)]
    df = table("id int, item string, n int", *rows, (None, "lost", 1), (3, None, 1))
    matrix = reshape.pivot_sum(df, "id", "item", "n")
    assert matrix.columns == ["id", "_2", "ID_2", "MUG", "mug_2"]
    assert_rows_equal(matrix, [(1, 0, 0, 0, -1), (2, 1, 5, 0, 0)])


def test_crosstab_includes_zero_counts_and_marginal_totals(table):
    df = table(
        "r string, c string",
        ("a", "x"),
        ("a", "x"),
        ("b", "y"),
        ("b", None),
        (None, "z"),
    )
    assert_rows_equal(
        reshape.crosstab(df, "r", "c"),
        [
            ("a", "x", 2, 2, 2, 3),
            ("a", "y", 0, 2, 1, 3),
            ("b", "x", 0, 1, 2, 3),
            ("b", "y", 1, 1, 1, 3),
        ],
    )
    assert_rows_equal(reshape.crosstab(df.limit(0), "r", "c"), [])


def test_supports_high_cardinality_columns(spark):
    df = spark.range(10_001).selectExpr("id % 2 AS side", "id")
    assert len(reshape.collect_levels(df, ["id"])["id"]) == 10_001
    cells = chi_square_test(df, "side", "id")
    agg_exprs = [
        "count(*)",
        "sum(observed)",
        "max(statistic)",
        "max(degrees_of_freedom)",
    ]
    assert_rows_equal(
        cells.selectExpr(*agg_exprs), [(20_002, 10_001, 10_001.0, 10_000)]
    )


@pytest.mark.parametrize(("level_bytes", "broadcasts"), [(1024, 1), (0, 0)])
def test_broadcasts_only_levels_within_size_threshold(
    spark, monkeypatch, level_bytes, broadcasts
):
    plans = []
    cut_lineage = reshape.cut_lineage
    number_rows = reshape.number_rows

    def cut_lineage_spy(df):
        plans.append(get_physical_plan(df))
        return cut_lineage(df)

    monkeypatch.setattr(reshape, "cut_lineage", cut_lineage_spy)
    # Truncate lineage so the small broadcast in number_rows is excluded from the captured plans.
    monkeypatch.setattr(
        reshape, "number_rows", lambda *args: cut_lineage(number_rows(*args))
    )
    monkeypatch.setattr(reshape, "BROADCAST_LEVEL_BYTES", level_bytes, raising=False)
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "3 AS n")

    matrix = reshape.sparse_sums(df, "id", "side", "n")
    matrix_plan = plans[-1]
    counts = reshape.crosstab(df, "id", "side")
    for plan in (matrix_plan, get_physical_plan(counts)):
        broadcast_columns = re.findall(
            r"BroadcastExchange.*?Scan ExistingRDD\[(\w+)", plan, re.DOTALL
        )
        assert broadcast_columns == ["level"] * broadcasts
    serialized = matrix.rows.select("row", matrix.listed())
    assert_rows_equal(serialized, [(n, "0,3" if n % 2 else "3,0") for n in range(200)])
    assert_rows_equal(
        counts,
        [(n, str(s), int(n % 2 == s), 1, 100, 200) for n in range(200) for s in (0, 1)],
    )


def test_sparse_matrix_writes_csv_with_one_column_per_level(table, folder):
    rows = [("r,1", 'a "b"', 2), ("r,1", "z\nz", -1), ("", "m", None), ("q", "", 4)]
    matrix = reshape.sparse_sums(
        table("r string, c string, n int", *rows), "r", "c", "n"
    )
    repartitioned = reshape.SparseMatrix(
        matrix.columns, matrix.rows.repartition(2), matrix.width
    )
    repartitioned.write_csv(folder("out"), "r", matrix.listed())
    files = [
        list(csv.reader(path.open(newline="")))
        for path in Path(folder("out")).glob("part*")
    ]
    assert [lines[0] for lines in files] == [["r", "", 'a "b"', "m", "z\nz"]] * 2
    assert_rows_equal(
        [line for lines in files for line in lines[1:]],
        [("r,1", "0", "2", "0", "-1"), ("", *"0000"), ("q", *"4000")],
    )
