"""Import the product dimension from a spreadsheet's CSV export."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.csv_files import read_csv
from tablecraft.sources.folders import require_no_overlap
from tablecraft.sources.tables import write_parquet

PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, unused string, unit_price double"
)

# Null marker used by the export.
NULL_TEXT = "Null"


def read_product_export(
    spark: SparkSession,
    path: str,
    line_ending: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read products from headerless CSVs with a byte-order mark and ``Null`` as the null marker."""
    return read_csv(
        spark,
        path,
        PRODUCT_SCHEMA,
        header=False,
        null_value=NULL_TEXT,
        line_ending=line_ending,
        line_breaks=line_breaks,
    )


def run_import_products(
    spark: SparkSession,
    source: str,
    output: str,
    line_ending: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Overwrite the Parquet product table with the rows of a CSV export."""
    require_no_overlap(spark, output, source)
    return write_parquet(
        read_product_export(spark, source, line_ending, line_breaks), output
    )
