"""Load files using schema inference and profile their columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from tablecraft.functions.columns import quoted
from tablecraft.operators.cleaning import non_finite_to_null
from tablecraft.sources.csv_files import read_csv
from tablecraft.sources.folders import require_no_overlap
from tablecraft.sources.json_files import read_json_lines
from tablecraft.sources.tables import create_small_dataframe, write_parquet

SUMMARY_SCHEMA = """
    column_name string, inferred_type string, n_values bigint,
    min_value double, mean_value double, max_value double
"""


def read_inferred(
    spark: SparkSession, path: str, file_format: str, line_breaks: bool = True
) -> DataFrame:
    """Read ``csv`` (with a header) or ``json`` (JSON Lines), inferring types from all records."""
    if file_format == "csv":
        return read_csv(spark, path, infer_types=True, line_breaks=line_breaks)
    if file_format == "json":
        return read_json_lines(spark, path, strict=True)
    raise ValueError(f"the format must be csv or json, not {file_format!r}")


def _classify_type(data_type: DataType) -> str:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if isinstance(data_type, IntegralType) or is_integral_decimal:
        return "integer"
    return "floating" if isinstance(data_type, NumericType) else "text"


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's type category, non-null count and, if numeric, min, mean and max.

    Columns with no non-null values are omitted.
    """
    column_types = {field.name: _classify_type(field.dataType) for field in df.schema}

    def build_stats_expr(name: str) -> str:
        value_expr = (
            f"double({'NULL' if column_types[name] == 'text' else quoted(name)})"
        )
        return f"struct(count({quoted(name)}), min({value_expr}), avg({value_expr}), max({value_expr}))"

    stats_row = df.selectExpr(*map(build_stats_expr, column_types)).first()
    rows = [
        (*col_info, *stats)
        for col_info, stats in zip(column_types.items(), stats_row)
        if stats[0]
    ]
    return create_small_dataframe(df.sparkSession, rows, SUMMARY_SCHEMA)


def run_inferred_load(
    spark: SparkSession,
    source: str,
    file_format: str,
    output: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Convert CSV or JSON Lines files to Parquet with inferred types and return a column summary.

    NaN and infinite values become null. Nothing is written if the inferred schema has no columns.
    """
    require_no_overlap(spark, output, source)
    source_df = non_finite_to_null(
        read_inferred(spark, source, file_format, line_breaks)
    )
    if not source_df.columns:
        return create_small_dataframe(spark, [], SUMMARY_SCHEMA)
    return summarize_columns(write_parquet(source_df, output))
