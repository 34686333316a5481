"""Read raw JSON records and number them in file order."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.ordering import number_rows
from tablecraft.sources.json_files import STRICT_JSON
from tablecraft.sources.scratch import cut_lineage
from tablecraft.sources.tables import broadcast_if_small, create_small_dataframe

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]
# Braces change the depth by 2, so a depth of 1 means directly inside a top-level array.
_DEPTH_CHANGES = {"[": 1, "]": -1, "{": 2, "}": -2}


def _read_delimited_chunks(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read one row per delimited chunk, with its file split, ``body`` and ``serial`` sort key."""
    raw_df = spark.read.text(path, lineSep=delimiter, recursiveFileLookup=True)
    chunks_df = raw_df.select(
        *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS),
        F.col("value").alias("body"),
    )
    # Checkpoint because file splits depend on the executor count and could differ on a rescan.
    return cut_lineage(chunks_df.withColumn("serial", F.monotonically_increasing_id()))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number lines using cumulative row counts per file split, avoiding a global sort.

    Only one row is collected for each split, which Spark has already listed on the driver.
    """
    lines_df = _read_delimited_chunks(spark, path)
    split_stats_df = lines_df.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    splits = sorted(split_stats_df.collect())
    start_numbers = accumulate((split.size for split in splits), initial=1)
    offsets_df = create_small_dataframe(
        spark,
        [
            (*split[:2], start - split.first)
            for split, start in zip(splits, start_numbers)
        ],
        "file_path string, file_block_start bigint, shift bigint",
    )
    offsets_df = broadcast_if_small(
        offsets_df, sum(len(split.file_path) + 16 for split in splits)
    )
    doc_no = F.col("serial") + F.col("shift")
    return lines_df.join(offsets_df, _FILE_SPLIT_COLUMNS).select(
        doc_no.alias("doc_no"), "body"
    )


def _with_preceding_sum(
    chunks_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each file, computed split by split."""
    totals_df = chunks_df.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.sum(value_col).alias(value_col)
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_window = Window.partitionBy(*_FILE_SPLIT_COLUMNS).orderBy("serial")

    def sum_preceding(window) -> Column:
        return F.sum(value_col).over(window) - F.col(value_col)

    joined_df = chunks_df.join(
        totals_df.select(
            *_FILE_SPLIT_COLUMNS, sum_preceding(file_window).alias(output_col)
        ),
        _FILE_SPLIT_COLUMNS,
    )
    return cut_lineage(
        joined_df.withColumn(
            output_col, F.col(output_col) + sum_preceding(split_window)
        )
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _read_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array elements by splitting on commas and rejoining the chunks of each element.

    Running quote and bracket counts locate element boundaries, so a file can be read in parallel.
    """
    without_escapes = F.regexp_replace("body", r"\\.", "")
    chunks_df = _read_delimited_chunks(spark, path, ",").withColumn(
        "quotes", _count_occurrences(without_escapes, '"')
    )
    chunks_df = _with_preceding_sum(chunks_df, "quotes", "quotes_before")

    quote_prefixed = F.concat(
        F.repeat(F.lit('"'), F.col("quotes_before") % 2), without_escapes
    )
    chunks_df = chunks_df.withColumn(
        "syntax", F.regexp_replace(quote_prefixed, '"[^"]*"?', "")
    )
    depth_change = sum(
        _count_occurrences(F.col("syntax"), bracket) * delta
        for bracket, delta in _DEPTH_CHANGES.items()
    )
    ends_unquoted = ((F.col("quotes_before") + F.col("quotes")) % 2 == 0).alias(
        "ends_unquoted"
    )
    chunks_df = chunks_df.select(
        *_FILE_SPLIT_COLUMNS,
        "serial",
        "body",
        depth_change.alias("change"),
        ends_unquoted,
    )
    chunks_df = _with_preceding_sum(chunks_df, "change", "depth")
    chunks_df = chunks_df.withColumn(
        "closes", F.expr("int(ends_unquoted AND depth + change = 1)")
    )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("file_block_start", "serial", "body"))
    )
    fragments_df = (
        _with_preceding_sum(chunks_df, "closes", "element")
        .groupBy("file_path", "element")
        .agg(
            F.array_join(sorted_chunks["body"], ",").alias("text"),
            F.max("closes").alias("closes"),
        )
    )
    # Add the missing brackets so that each valid fragment parses as a single-element array.
    array_json = F.expr(
        "concat(if(element > 0, '[', ''), text, if(closes = 1, ']', ''))"
    )
    bodies = F.coalesce(
        F.from_json(array_json, "array<string>", STRICT_JSON), F.array("text")
    )
    sort_keys = ["file_path", "element"]
    elements_df = cut_lineage(
        fragments_df.select(*sort_keys, F.explode(bodies).alias("body"))
    )
    return number_rows(elements_df, list(map(F.col, sort_keys)), "doc_no").select(
        "doc_no", "body"
    )


def read_json_texts(
    spark: SparkSession, path: str, *, arrays: bool = False
) -> DataFrame:
    """Read the raw records under ``path`` as ``doc_no`` (1-based, in file order) and ``body``.

    Each line is a record by default. With ``arrays``, each file holds one JSON array whose elements
    are the records, and string elements are unquoted. In a truncated array, only the last element
    is malformed. A file that is not an array is treated as a single record.
    """
    return (
        _read_array_elements(spark, path)
        if arrays
        else _read_numbered_lines(spark, path)
    )
