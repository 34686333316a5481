"""Market baskets, frequent itemsets and association rules. Itemsets are sorted arrays."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.sources.scratch import cut_lineage


def build_baskets(df: DataFrame, order: str, item: str, quantity: str) -> DataFrame:
    """Return one row per order, listing the ``items`` with a positive net quantity.

    Fully returned orders are kept with an empty basket. Lines with a null order or item are
    ignored. Lines are aggregated first, so basket size depends on distinct items, not line count.
    """
    totals_df = (
        df.filter(column(order).isNotNull() & column(item).isNotNull())
        .groupBy(column(order), column(item))
        .agg(F.sum(column(quantity)).alias("_net"))
    )
    purchased_items = F.collect_list(F.when(F.col("_net") > 0, column(item)))
    return totals_df.groupBy(column(order)).agg(
        F.sort_array(purchased_items).alias("items")
    )


def frequent_itemsets(baskets_df: DataFrame, min_support: float) -> DataFrame:
    """Find all itemsets, of any size, with a support of at least ``min_support``.

    The output columns are ``items``, ``order_count``, ``all_orders`` and ``support``. The input is
    scanned several times, so pass a materialized or checkpointed DataFrame.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    n_orders = max(baskets_df.count(), 1)
    # Set the threshold halfway between two counts to avoid floating-point error (0.07 * 100 > 7).
    min_count = math.ceil(Fraction(str(min_support)) * n_orders)
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_orders).fit(
        baskets_df
    )
    return model.freqItemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("order_count"),
        F.lit(n_orders).cast("bigint").alias("all_orders"),
        (F.col("freq") / n_orders).alias("support"),
    )


def association_rules(itemsets_df: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Generate all association rules with a lift of at least ``min_lift``.

    Both ``antecedent`` and ``consequent`` may contain multiple items, whereas MLlib only supports
    single-item consequents. The other columns are ``support``, ``confidence`` and ``lift``. The
    threshold comparison uses exact arithmetic.
    """
    itemsets_df = cut_lineage(itemsets_df)
    # Each bitmask selects the antecedent's items. Skip the two masks that would leave a side empty.
    masks = F.expr("sequence(1L, shiftleft(1L, size(items)) - 2)")

    def select_items(bit: int) -> Column:
        return F.filter("items", lambda _, position: F.getbit("mask", position) == bit)

    def get_itemset_counts(name: str) -> DataFrame:
        return itemsets_df.select("items", "order_count").toDF(name, f"{name}_count")

    def multiply_exact(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(38, 0)") * F.col(right)

    rules_df = (
        itemsets_df.filter(F.size("items") > 1)
        .withColumn("mask", F.explode(masks))
        .withColumns({"antecedent": select_items(1), "consequent": select_items(0)})
        .join(get_itemset_counts("antecedent"), "antecedent")
        .join(get_itemset_counts("consequent"), "consequent")
    )
    observed = multiply_exact("order_count", "all_orders")
    expected = multiply_exact("antecedent_count", "consequent_count")
    cutoff = Fraction(str(min_lift))
    return rules_df.filter(
        observed * cutoff.denominator >= expected * cutoff.numerator
    ).select(
        "antecedent",
        "consequent",
        "support",
        (F.col("order_count") / F.col("antecedent_count")).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )
