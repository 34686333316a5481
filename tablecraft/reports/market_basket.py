"""Market basket analysis queries over a store's order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import quoted
from tablecraft.operators import baskets
from tablecraft.plans import market_basket
from tablecraft.reports.purchases import PADDING_PATTERN
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.scratch import cut_lineage, generate_scratch_path
from tablecraft.sources.tables import read_table


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "store_order_lines", market_basket.ORDER_LINE_SCHEMA
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_basket.build_order_baskets(read_order_lines(spark, data_dir))


def _concat_columns(separator: str, columns: list[str]) -> Column:
    """Concatenate a data-dependent list of columns into one string to keep the schema fixed."""
    concat_args = "".join(f", string({quoted(name)})" for name in columns)
    return F.expr(f"concat_ws('{separator}'{concat_args})")


BASKETS_CTE = f"""
WITH RECURSIVE lines AS (
    SELECT * REPLACE (regexp_replace(product_name, '{PADDING_PATTERN}', '', 'g') AS product_name)
    FROM store_order_lines
), totals AS (
    SELECT order_id, product_name AS product, coalesce(sum(quantity), 0) AS net
    FROM lines
    WHERE order_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
), orders AS (
    SELECT DISTINCT order_id FROM totals
), popular AS (
    SELECT order_id, product FROM totals WHERE net > 0
    QUALIFY 100 * count(*) OVER (PARTITION BY product) >= 9 * (SELECT count(*) FROM orders)
), subsets AS (
    SELECT order_id, [product] AS items FROM popular
    UNION ALL
    SELECT order_id, list_append(items, product)
    FROM subsets JOIN popular USING (order_id)
    WHERE product > items[-1]
), itemsets AS (
    SELECT items, count(*) AS n, (SELECT count(*) FROM orders) AS all_orders
    FROM subsets
    GROUP BY items
    HAVING 100 * count(*) >= 9 * (SELECT count(*) FROM orders)
)
"""


def encode_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ordinal- and one-hot-encoded lines to CSV and return them with concatenated flags."""
    encoded_df, indicator_cols = market_basket.encode_order_lines(
        read_order_lines(spark, data_dir)
    )
    return write_csv(
        encoded_df, output or generate_scratch_path(spark, "encoded_lines")
    ).select(
        "order_id",
        "product_name",
        "quantity",
        "priority_code",
        "satisfaction_code",
        _concat_columns("", indicator_cols["order_region"]).alias("region_flags"),
        _concat_columns("", indicator_cols["order_segment"]).alias("segment_flags"),
    )


ENCODE_ORDER_LINES_SQL = f"""{BASKETS_CTE}, levels AS (
    SELECT list_sort(list_distinct(list(order_region))) AS regions,
           list_sort(list_distinct(list(order_segment))) AS segments
    FROM lines
)
SELECT order_id, product_name, quantity,
       list_position(['Low', 'Medium', 'High'], order_priority) - 1 AS priority_code,
       list_position(
           ['Prefer not to answer', 'Very Dissatisfied', 'Dissatisfied', 'Satisfied',
            'Very Satisfied'],
           customer_order_satisfaction
       ) - 1 AS satisfaction_code,
       array_to_string([if(r = order_region, '1', '0') FOR r IN regions], '') AS region_flags,
       array_to_string([if(s = order_segment, '1', '0') FOR s IN segments], '') AS segment_flags
FROM lines, levels
"""


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket per order, net of returns."""
    return market_basket.format_baskets_for_csv(_read_baskets(spark, data_dir))


ORDER_BASKETS_SQL = f"""{BASKETS_CTE}
SELECT order_id, (count(*) FILTER (net > 0))::INT AS item_count,
       coalesce(string_agg(product, '|' ORDER BY product) FILTER (net > 0), '') AS basket
FROM totals
GROUP BY ALL
"""


def order_product_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write net quantities as a wide order-product matrix; return them concatenated per order."""
    output = output or generate_scratch_path(spark, "matrix")
    return market_basket.write_matrices(read_order_lines(spark, data_dir), output)


ORDER_PRODUCT_MATRIX_SQL = f"""{BASKETS_CTE}, grid AS (
    SELECT * FROM orders, (SELECT DISTINCT product FROM totals)
)
SELECT order_id, string_agg(coalesce(net, 0)::VARCHAR, ',' ORDER BY product) AS quantities
FROM grid LEFT JOIN totals USING (order_id, product)
GROUP BY ALL
"""


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = market_basket.MIN_SUPPORT
) -> DataFrame:
    """Return all itemsets whose support (fraction of orders) is at least ``min_support``."""
    baskets_df = cut_lineage(_read_baskets(spark, data_dir))
    return baskets.frequent_itemsets(baskets_df, min_support).select(
        market_basket.listed("items").alias("itemset"),
        F.size("items").alias("set_size"),
        "order_count",
        "support",
    )


FREQUENT_ITEMSETS_SQL = f"""{BASKETS_CTE}
SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS set_size, n AS order_count,
       n / all_orders AS support
FROM itemsets
"""


def strongest_product_rules(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` association rules by lift, breaking ties by product name."""
    baskets_df = cut_lineage(_read_baskets(spark, data_dir))
    return market_basket.product_rules(baskets_df).limit(k)


RULES_CTE = f"""{BASKETS_CTE}, rules AS (
    SELECT array_to_string(a.items, '|') AS antecedent, array_to_string(c.items, '|') AS consequent,
           whole.n / whole.all_orders AS support, whole.n / a.n AS confidence,
           whole.n * whole.all_orders / (a.n * c.n) AS lift
    FROM itemsets whole
    JOIN itemsets a ON list_has_all(whole.items, a.items)
    JOIN itemsets c ON c.items = [item FOR item IN whole.items IF NOT list_contains(a.items, item)]
    WHERE whole.n * whole.all_orders >= a.n * c.n
)
"""

STRONGEST_PRODUCT_RULES_SQL = f"""{RULES_CTE}
SELECT * FROM rules ORDER BY lift DESC, antecedent, consequent LIMIT 3
"""
