"""Market basket analysis: encode order lines, build baskets and mine association rules."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import lookup, quoted
from tablecraft.functions.text import strip_text
from tablecraft.operators.baskets import (
    association_rules,
    build_baskets,
    frequent_itemsets,
)
from tablecraft.operators.ordering import number_rows
from tablecraft.operators.reshape import one_hot, pivot_sum, sparse_sums
from tablecraft.session import run_concurrently
from tablecraft.sources.csv_files import read_csv_by_name, write_csv
from tablecraft.sources.folders import require_no_overlap, join_path
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.scratch import cached, cut_lineage

ORDER_LINE_SCHEMA = """
    order_id bigint, product_name string, quantity int, order_priority string,
    customer_order_satisfaction string, order_region string, order_segment string
"""

# Ordinal encodings for order priority and customer satisfaction.
PRIORITY_CODES = {"Low": 0, "Medium": 1, "High": 2}
SATISFACTION_CODES = {
    "Prefer not to answer": 0,
    "Very Dissatisfied": 1,
    "Dissatisfied": 2,
    "Satisfied": 3,
    "Very Satisfied": 4,
}

# Lookup table name -> (value column, surrogate key column that replaces it).
LOOKUPS = {
    "products": ("product_name", "product_id"),
    "regions": ("order_region", "region_id"),
    "segments": ("order_segment", "segment_id"),
}

# Minimum support (fraction of orders) for an itemset and minimum lift for a rule.
MIN_SUPPORT = 0.09
MIN_LIFT = 1.0


def _with_clean_names(order_lines: DataFrame) -> DataFrame:
    return order_lines.withColumn("product_name", strip_text("product_name"))


def listed(items_col: str) -> Column:
    """Format an array of products as a pipe-delimited string."""
    return F.array_join(items_col, "|")


def encode_order_lines(
    order_lines: DataFrame,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Ordinal-encode priority and satisfaction, and one-hot encode region and segment.

    Also returns a mapping from each one-hot encoded column to its indicator column names.
    """
    encoded = _with_clean_names(order_lines).withColumns(
        {
            "priority_code": lookup("order_priority", PRIORITY_CODES),
            "satisfaction_code": lookup(
                "customer_order_satisfaction", SATISFACTION_CODES
            ),
        }
    )
    encoded = encoded.drop("order_priority", "customer_order_satisfaction")
    return one_hot(encoded, ["order_region", "order_segment"])


def build_order_baskets(order_lines: DataFrame) -> DataFrame:
    """Return each ``order_id`` with its purchased ``items``, net of returns."""
    return build_baskets(
        _with_clean_names(order_lines), "order_id", "product_name", "quantity"
    )


def format_baskets_for_csv(baskets: DataFrame) -> DataFrame:
    """Format each basket as an item count and a delimited string for CSV output."""
    return baskets.select(
        "order_id", F.size("items").alias("item_count"), listed("items").alias("basket")
    )


def build_quantity_matrix(order_lines: DataFrame) -> DataFrame:
    """Pivot order lines to one row per ``order_id`` and one net quantity column per product."""
    return pivot_sum(
        _with_clean_names(order_lines), "order_id", "product_name", "quantity"
    )


def build_presence_matrix(quantities: DataFrame) -> DataFrame:
    """Convert :func:`build_quantity_matrix` output to booleans, true for positive quantities."""
    product_cols = map(quoted, quantities.columns[1:])
    return quantities.selectExpr(
        "order_id", *(f"{name} > 0 AS {name}" for name in product_cols)
    )


def write_matrices(order_lines: DataFrame, output: str) -> DataFrame:
    """Write both matrices, of any width, to the CSV directories ``quantities`` and ``presence``.

    Returns each ``order_id`` with its ``quantities`` serialized as a single string.
    """
    matrix = sparse_sums(
        _with_clean_names(order_lines), "order_id", "product_name", "quantity"
    )
    row_exprs = {
        "quantities": matrix.listed(),
        "presence": matrix.listed(lambda qty: qty > 0),
    }
    write_tasks = (
        partial(matrix.write_csv, join_path(output, name), "order_id", row_expr)
        for name, row_expr in row_exprs.items()
    )
    run_concurrently(order_lines.sparkSession, write_tasks)
    return matrix.rows.select("row", row_exprs["quantities"]).toDF(
        "order_id", "quantities"
    )


def _sort_by_lift(rules: DataFrame) -> DataFrame:
    return rules.orderBy(F.desc("lift"), "antecedent", "consequent")


def product_rules(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return association rules by descending lift, with antecedent and consequent as strings."""
    rules = association_rules(frequent_itemsets(baskets, min_support), min_lift)
    return _sort_by_lift(
        rules.withColumns({name: listed(name) for name in ("antecedent", "consequent")})
    )


def run_market_basket(
    spark: SparkSession,
    source: str,
    output: str,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    line_breaks: bool = True,
) -> DataFrame:
    """Mine an order-line CSV for products that are frequently bought together.

    Overwrites the CSV directories ``encoded_lines``, ``baskets`` and ``rules`` under ``output``,
    and returns the rules sorted by descending lift.
    """
    require_no_overlap(spark, output, source)

    def write_encoded_lines(order_lines: DataFrame) -> DataFrame:
        encoded, _ = encode_order_lines(order_lines)
        return write_csv(encoded, join_path(output, "encoded_lines"))

    def mine_rules(order_lines: DataFrame) -> DataFrame:
        baskets = cut_lineage(build_order_baskets(order_lines))
        outputs = {
            "rules": partial(product_rules, baskets, min_support, min_lift),
            "baskets": format_baskets_for_csv(baskets),
        }
        return write_outputs(spark, output, outputs)["rules"]

    with cached(read_csv_by_name(spark, source, ORDER_LINE_SCHEMA, line_breaks)) as df:
        rules, _ = run_concurrently(
            spark, [partial(mine_rules, df), partial(write_encoded_lines, df)]
        )
    return _sort_by_lift(rules)


def run_normalize_order_lines(
    spark: SparkSession, source: str, output: str, line_breaks: bool = True
) -> DataFrame:
    """Normalize an order-line CSV into lookup tables and order lines that reference them by ID.

    Overwrites ``order_lines`` and one CSV directory per ``LOOKUPS`` entry under ``output``. Values
    are matched exactly and assigned IDs from 1 in code point order; nulls get no ID. Returns the
    written order lines joined to their lookup values.
    """
    require_no_overlap(spark, output, source)

    def build_lookup(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
        distinct_values = df.select(value_col).dropna().distinct()
        return number_rows(distinct_values, [F.col(value_col)], key_col).select(
            key_col, value_col
        )

    with cached(
        read_csv_by_name(spark, source, ORDER_LINE_SCHEMA, line_breaks)
    ) as order_lines:
        tables = {
            name: partial(build_lookup, order_lines, *cols)
            for name, cols in LOOKUPS.items()
        }
        lookups = write_outputs(spark, output, tables)
        for name, (value_col, _) in LOOKUPS.items():
            order_lines = order_lines.join(lookups[name], value_col, "left").drop(
                value_col
            )
        result = write_csv(order_lines, join_path(output, "order_lines"))

    for name, (_, key_col) in LOOKUPS.items():
        result = result.join(lookups[name], key_col, "left")
    lookup_cols = (name for table in lookups.values() for name in table.columns)
    return result.select("order_id", "quantity", *lookup_cols)
