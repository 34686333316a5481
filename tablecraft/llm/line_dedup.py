"""Cross-site boilerplate line removal using only built-in Spark functions.

Raw line frequency is a poor signal, since one site may repeat its own footer a million times.
Instead, a line is boilerplate if it appears on many distinct sites. Site counts are estimated with
a HyperLogLog sketch and recomputed exactly wherever the estimation error could change the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column
from tablecraft.llm.frames import (
    HotKeys,
    find_hot_keys,
    row_key,
    salted_lookup,
    unique_column_name,
)
from tablecraft.llm.spans import let
from tablecraft.sources.scratch import materialize_table

# Skip the exact count only if the estimate's distance from the threshold exceeds both margins.
MARGIN_STANDARD_ERRORS = 6
MARGIN_SITES = 2


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_occurrences(docs: DataFrame, site: ColumnOrName) -> DataFrame:
    """Return ``row``, ``position``, ``site`` and a 128-bit ``line`` hash per non-blank line."""
    lines = docs.select(
        row_key().alias("row"), column(site).alias("site"), "text"
    ).select("row", "site", F.posexplode(_split_lines()).alias("position", "line"))
    trimmed = F.btrim("line", F.lit(" \t\v\f\r"))
    return lines.filter(trimmed != "").withColumn("line", F.unhex(F.md5(trimmed)))


def _estimate_site_counts(occurrences: DataFrame, sketch_bits: int) -> DataFrame:
    """Estimate the number of distinct sites for each repeated line.

    Output columns: ``line``, ``uses`` (occurrence count), ``estimate`` (approximate site count) and
    ``first`` (first occurrence).
    """
    # Hash the site because HLL sketches ignore empty strings.
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    line_stats = occurrences.groupBy("line").agg(
        F.count("*").alias("uses"),
        F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, sketch_bits)).alias(
            "estimate"
        ),
        F.min(F.struct("row", "position")).alias("first"),
    )
    return line_stats.filter("uses > 1")


def _find_boilerplate_lines(
    line_stats: DataFrame,
    occurrences: DataFrame,
    hot_keys: HotKeys,
    min_sites: int,
    sketch_bits: int,
) -> DataFrame:
    """Return the ``line`` and ``first`` occurrence of lines on at least ``min_sites`` sites."""
    standard_error = 1.04 / math.sqrt(2**sketch_bits) * min_sites
    margin = max(MARGIN_STANDARD_ERRORS * standard_error, MARGIN_SITES)
    excess_sites = F.col("estimate") - min_sites
    above_margin = line_stats.filter(excess_sites > margin).select("line", "first")
    within_margin = line_stats.filter(F.abs(excess_sites) <= margin).select(
        "line", "first"
    )
    exact_counts = (
        salted_lookup(occurrences, within_margin, "line", hot_keys)
        .groupBy("line", "first")
        .agg(F.count_distinct("site").alias("sites"))
    )
    return above_margin.unionByName(
        exact_counts.filter(F.col("sites") >= min_sites).drop("sites")
    )


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName,
    min_sites: int = 5,
    *,
    keep_first: bool = False,
    count_as: str | None = None,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, preserving all rows and columns.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace. Blank lines are always
    kept. With ``keep_first``, each boilerplate line's first occurrence in the document with the
    smallest ID is also kept, so a widely copied article is not lost entirely. ``count_as`` names
    an optional output column for the number of lines removed from each row.

    Null text stays null, and text with every line removed becomes empty. Null sites are not
    counted, but their documents are still cleaned. Rows with the same ID and text get the same
    result.
    """
    if min_sites < 2:
        raise ValueError(f"min_sites must be at least 2, not {min_sites}")

    occurrences = materialize_table(_line_occurrences(docs, site), "lines")
    line_stats = materialize_table(
        _estimate_site_counts(occurrences, sketch_bits), "line_spread"
    )
    hot_keys = find_hot_keys(line_stats, "line", "uses")
    boilerplate = _find_boilerplate_lines(
        line_stats, occurrences, hot_keys, min_sites, sketch_bits
    )
    matches = salted_lookup(occurrences.drop("site"), boilerplate, "line", hot_keys)
    if keep_first:
        matches = matches.filter(F.struct("row", "position") != F.col("first"))

    join_key = unique_column_name(docs, "row")
    removed_col = unique_column_name(docs, "gone")
    removals = matches.groupBy(F.col("row").alias(join_key)).agg(
        F.collect_set("position").alias(removed_col)
    )
    # Use a shuffle hash join to avoid sorting the documents.
    joined_df = docs.withColumn(join_key, row_key()).join(
        removals.hint("shuffle_hash"), join_key, "left"
    )

    def rebuild_text(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_col)
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    output_cols = {name: column(name) for name in docs.columns}
    output_cols["text"] = F.nvl2(
        removed_col, let(_split_lines(), rebuild_text), F.col("text")
    )
    if count_as:
        output_cols[count_as] = F.zeroifnull(F.array_size(removed_col)).cast("bigint")
    return joined_df.select(*(expr.alias(name) for name, expr in output_cols.items()))
