"""Read and write RFC 4180 CSV with lossless round trips.

Spark's defaults trim values, escape quotes with a backslash and read empty strings as null. Here
quotes are doubled, whitespace is preserved, an empty field is null and ``""`` is an empty string.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecraft.functions.columns import ColumnOrName, column, quoted
from tablecraft.sources.tables import Schema, as_struct

logger = logging.getLogger(__name__)

DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the number of rows per output file.
ROWS_PER_FILE = 500_000

# The reader always parses an empty field as null, and only preserves "" if nullValue is a
# different string. This sentinel uses Unicode noncharacters, which do not occur in real data.
_SENTINEL = "\ufdd0\ufdd1"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    header: bool = True,
    null_value: str | None = None,
    infer_types: bool = False,
    line_breaks: bool = True,
    line_ending: str | None = None,
) -> DataFrame:
    """Read CSV files, skipping any byte-order mark and failing on a bad header or malformed row.

    Without a schema all columns are strings, unless ``infer_types`` is set, which takes an extra
    pass. ``null_value`` is an additional string to read as null. ``line_ending`` defaults to the
    first line break in each file; other kinds of line break are treated as part of a value.

    ``line_breaks`` allows multiline values, so each file is read by a single task. Disable it for
    large files without multiline values. Spark then splits the files across tasks, treats every
    kind of line break as a row delimiter, and skips whitespace-only rows.
    """
    reader = spark.read.options(
        **DIALECT,
        header=header,
        enforceSchema=False,
        inferSchema=infer_types,
        mode="FAILFAST",
        multiLine=line_breaks,
        nullValue=null_value or _SENTINEL,
    )
    return reader.csv(path, schema=schema, lineSep=line_ending)


def _normalize_column_name(name: str) -> str:
    return "".join(filter(str.isalnum, name.lower()))


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: Schema,
    line_breaks: bool = True,
    *,
    allow_missing: bool = False,
) -> DataFrame:
    """Read CSV files, matching header columns to ``schema`` by normalized name in any order.

    Matching ignores case and non-alphanumeric characters, so ``SquareFootage`` matches
    ``square_footage``. Schema columns come first, followed by any extra columns as strings. A
    missing column raises ``ValueError``, or is filled with null if ``allow_missing`` is set.
    See :func:`read_csv` for ``line_breaks``.
    """
    expected_fields = {
        _normalize_column_name(field.name): field for field in as_struct(schema)
    }
    source_schema, target_names = StructType(), []
    for position, header_field in enumerate(read_csv(spark, path).schema):
        field = expected_fields.get(
            _normalize_column_name(header_field.name), header_field
        )
        # Spark names a blank header by position, but treats it as null during header validation.
        is_blank = header_field.name == f"_c{position}"
        source_schema.add(_SENTINEL if is_blank else header_field.name, field.dataType)
        target_names.append(field.name)

    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in expected_fields.values()
        if f.name not in target_names
    }
    if missing_columns and not allow_missing:
        raise ValueError(f"{path} lacks the columns {list(missing_columns)}")
    column_order = dict.fromkeys(
        [*(field.name for field in expected_fields.values()), *target_names]
    )
    df = read_csv(spark, path, source_schema, line_breaks=line_breaks).toDF(
        *target_names
    )
    return df.withColumns(missing_columns).select(*map(quoted, column_order))


def write_csv(df: DataFrame, path: str, *, header: bool = True) -> DataFrame:
    """Overwrite a CSV directory and return a DataFrame that reads it back.

    Readers skip blank lines, so nulls in a single-column DataFrame are written as ``NULL``.
    """
    null_value = "NULL" if len(df.columns) == 1 else None
    writer = df.write.options(**DIALECT, header=header, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", nullValue=null_value, lineSep="\n")
    logger.info("replaced %s", path)
    return read_csv(
        df.sparkSession,
        path,
        df.schema,
        header=header,
        null_value=null_value,
        line_ending="\n",
    )


def format_csv_field(value: ColumnOrName) -> Column:
    """Format a value as a CSV field, quoting and escaping it if needed."""
    text = column(value).cast("string")
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike('^$|[",\r\n]'), quoted_text).otherwise(text)


def write_csv_lines(lines_df: DataFrame, header: Column, path: str) -> None:
    """Overwrite a CSV directory with preformatted lines.

    Use this for tables that are too wide for Spark to plan as individual columns.
    """
    # The low 33 bits of the ID are the row index within a partition; each partition is one file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    text = F.concat_ws("\n", F.when(is_first_row, header), "line")
    lines_df.toDF("line").select(text).write.mode("overwrite").text(path)
    logger.info("replaced %s", path)
