"""Reshape between long and wide formats: unpivot, pivot, cross-tabulation and one-hot encoding.

A categorical column may have any number of levels. Cross-tabulations and sparse matrices keep them
distributed. They are collected to the driver only to build a schema with one column per level.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, indicator, quoted
from tablecraft.operators.ordering import number_rows
from tablecraft.sources.csv_files import format_csv_field, write_csv_lines
from tablecraft.sources.scratch import cut_lineage
from tablecraft.sources.tables import estimate_size_bytes

# Broadcast the levels table if its measured size is within this threshold.
BROADCAST_LEVEL_BYTES = 8 * 1024 * 1024


def stack_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``column_name`` and ``value`` as ``data_type``."""
    cast_df = df.select(
        *map(column, keep), *(column(c).cast(data_type).alias(c) for c in columns)
    )
    return cast_df.unpivot(
        [*map(column, keep)], [*map(column, columns)], "column_name", "value"
    )


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values as text, in code point order, in one scan."""
    level_rows = sorted(
        stack_columns(df, columns, "string").dropna().distinct().collect()
    )
    return {
        name: [row.value for row in level_rows if row.column_name == name]
        for name in columns
    }


def deduplicate_column_names(
    candidates: Sequence[str], existing_names: Sequence[str] = ()
) -> list[str]:
    """Convert data values to safe, unique column names.

    Spark is case-insensitive, so ``Mug`` after ``MUG`` becomes ``Mug_2``. It also applies variable
    substitution to ``${...}`` in SQL, even inside backticks, so that is rewritten as ``$_{...}``.
    """
    used_names = {"", *(name.lower() for name in existing_names)}
    names = []
    for candidate in candidates:
        base = candidate.replace("${", "$_{")
        name, suffix = base, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def one_hot(
    df: DataFrame, columns: Sequence[str], *, drop_first: bool = False
) -> tuple[DataFrame, dict[str, list[str]]]:
    """One-hot encode ``columns`` as 0/1 columns ``<column>_<value>``; null encodes as all zeros.

    Returns the encoded DataFrame and a mapping from each replaced column to its indicator columns.
    ``drop_first`` omits each column's first level, as required for a regression with an intercept.
    """
    encoded_cols = {}
    for name, levels in collect_levels(df, columns).items():
        levels = levels[1:] if drop_first else levels
        encoded_cols[name] = deduplicate_column_names(
            [f"{name}_{level}" for level in levels], df.columns
        )
        indicators = (
            indicator(column(name).cast("string") == level) for level in levels
        )
        df = df.withColumns(dict(zip(encoded_cols[name], indicators)))
    return df.drop(*columns), encoded_cols


def _cell_sums(
    df: DataFrame, row_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    cells = df.select(
        column(row_col), column(pivot_col).cast("string"), column(value_col)
    )
    cells = cells.toDF("row", "level", "amount").dropna(subset=["row", "level"])
    return cells.groupBy("row", "level").agg(F.sum("amount").alias("amount"))


def _join_levels(cells: DataFrame, columns: DataFrame, key: str) -> DataFrame:
    """Join ``cells`` to the levels table without ever broadcasting ``cells``.

    Spark estimates a checkpoint's size from its compressed source files. Without a join hint, it
    mistakes millions of cells for a small table and collects them all on the driver.
    """
    can_broadcast = estimate_size_bytes(columns) <= BROADCAST_LEVEL_BYTES
    return cells.join(columns.hint("broadcast" if can_broadcast else "merge"), key)


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix of any ``width`` that stores only its populated cells.

    ``columns`` maps each ``level`` to its 1-based ``position`` in code point order. ``rows`` maps
    each ``row`` to its ``cells``, a sorted array of (position, amount) structs.
    """

    columns: DataFrame
    rows: DataFrame
    width: int

    def listed(
        self, show: Callable[[Column], Column] = lambda amount: amount
    ) -> Column:
        """Format each record of ``rows`` as a comma-separated string of cells, including zeros."""

        def format_amount(amount: Column) -> Column:
            return F.concat(F.lit(","), show(amount).cast("string"))

        def format_with_preceding_zeros(cell: Column, index: Column) -> Column:
            gap = (
                cell["position"]
                - F.zeroifnull(F.get("cells", index - 1)["position"])
                - 1
            )
            return F.concat(
                F.repeat(format_amount(F.lit(0)), gap), format_amount(cell["amount"])
            )

        trailing_zeros = F.repeat(
            format_amount(F.lit(0)), self.width - F.element_at("cells", -1)["position"]
        )
        text = F.concat(
            F.array_join(F.transform("cells", format_with_preceding_zeros), ""),
            trailing_zeros,
        )
        return F.substr(text, F.lit(2))

    def write_csv(self, path: str, row_header: str, cells: Column) -> None:
        """Overwrite a CSV directory with one column per level; ``cells`` is from :meth:`listed`."""
        level_headers = F.sort_array(
            F.collect_list(F.struct("position", format_csv_field("level")))
        )["col2"]
        header = F.concat_ws(",", format_csv_field(F.lit(row_header)), level_headers)
        lines = self.rows.select(F.concat_ws(",", format_csv_field("row"), cells))
        write_csv_lines(lines, self.columns.agg(header).scalar(), path)


def sparse_sums(
    df: DataFrame, row_col: str, pivot_col: str, value_col: str
) -> SparseMatrix:
    """Sum ``value_col`` into one row per ``row_col`` value and one column per ``pivot_col`` level.

    Rows with a null in either key are ignored. Only populated cells are shuffled, whereas Spark's
    built-in ``pivot`` would shuffle full-width rows.
    """
    cells = cut_lineage(_cell_sums(df, row_col, pivot_col, value_col))
    levels = number_rows(cells.select("level").distinct(), [F.col("level")], "position")
    cell = F.struct("position", F.zeroifnull("amount").alias("amount"))
    indexed_cells = _join_levels(cells, levels, "level")
    rows = indexed_cells.groupBy("row").agg(F.sort_array(F.collect_list(cell)))
    return SparseMatrix(levels, cut_lineage(rows.toDF("row", "cells")), levels.count())


def pivot_sum(df: DataFrame, row_col: str, pivot_col: str, value_col: str) -> DataFrame:
    """Return :func:`sparse_sums` as a zero-filled DataFrame with one column per level."""
    matrix = sparse_sums(df, row_col, pivot_col, value_col)
    names = deduplicate_column_names(
        collect_levels(matrix.columns, ["level"])["level"], [row_col]
    )
    pivot_exprs = (
        f"coalesce(cells[{i}], 0) AS {quoted(name)}" for i, name in enumerate(names, 1)
    )
    cells_by_position = matrix.rows.withColumn("cells", F.map_from_entries("cells"))
    return cells_by_position.selectExpr(f"`row` AS {quoted(row_col)}", *pivot_exprs)


def crosstab(df: DataFrame, row_col: str, pivot_col: str) -> DataFrame:
    """Build a long-format contingency table of two categorical columns, including empty cells.

    Returns ``row_value``, ``column_value`` (as a string), ``observed``, ``row_total``,
    ``column_total`` and ``grand_total``. Rows with a null in either column are ignored.
    Apply :func:`sparse_sums` to the result to get the wide format.
    """
    cells = cut_lineage(
        _cell_sums(df.withColumn("_one", F.lit(1)), row_col, pivot_col, "_one")
    )
    row_totals = cells.groupBy("row").agg(F.sum("amount").alias("row_total"))
    column_totals = cells.groupBy("level").agg(F.sum("amount").alias("column_total"))
    column_totals = number_rows(column_totals, [F.col("level")], "position")
    num_columns, grand_total = column_totals.agg(
        F.count("*"), F.sum("column_total")
    ).first()
    grid = row_totals.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.lit(num_columns)))
    )
    return (
        _join_levels(grid, column_totals, "position")
        .join(cells.hint("merge"), ["row", "level"], "left")
        .select(
            F.col("row").alias("row_value"),
            F.col("level").alias("column_value"),
            F.zeroifnull("amount").alias("observed"),
            "row_total",
            "column_total",
            F.lit(grand_total).cast("bigint").alias("grand_total"),
        )
    )
