"""Flatten nested e-commerce purchase documents into four tables and clean contact details.

The input has one row per document, with its position in ``doc_no`` and its raw JSON in ``body``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_date
from tablecraft.functions.numbers import finite_or_null, build_parse_sql
from tablecraft.functions.text import (
    collapse_whitespace,
    digits_only,
    strip_text,
    title_text,
)
from tablecraft.operators.ordering import first_per_key
from tablecraft.operators.profile import row_counts
from tablecraft.session import run_concurrently
from tablecraft.sources.csv_files import read_csv, write_csv
from tablecraft.sources.folders import (
    qualify_path,
    require_no_overlap,
    rewrite_in_place,
    join_path,
)
from tablecraft.sources.json_files import parse_json_objects, write_json_lines
from tablecraft.sources.json_texts import read_json_texts
from tablecraft.sources.scratch import cached

RAW_DOCUMENT_SCHEMA = "doc_no bigint, body string"

# Read leaf fields as strings and cast later, so an invalid value only nulls its own column.
_CUSTOMER_STRUCT = """struct<
    customer_id: string, name: string, email: string, phone: string, address: string
>"""
# The source has two spellings of the vendor key, one with a trailing colon and space.
_CART_ENTRY_STRUCT = """struct<
    product_id: string, `vendor: `: string, vendor: string, product_category: string,
    product_name: string, quantity: string, price: string
>"""
DOCUMENT_FIELDS = {
    "transaction_id": "string",
    "customer": _CUSTOMER_STRUCT,
    "transaction_date": "string",
    "shipping_method": "string",
    "total_amount": "string",
    "shopping_cart": f"array<{_CART_ENTRY_STRUCT}>",
}
HEADER_FIELDS = tuple(name for name in DOCUMENT_FIELDS if name != "shopping_cart")


def read_raw_documents(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read raw documents from a ``parquet`` table, JSON ``lines``, or a JSON ``array`` per file."""
    if layout == "parquet":
        return spark.read.schema(RAW_DOCUMENT_SCHEMA).parquet(path)
    if layout not in ("lines", "array"):
        raise ValueError(f"layout must be parquet, lines or array, not {layout!r}")
    return read_json_texts(spark, path, arrays=layout == "array")


def parse_documents(
    texts: DataFrame, *fields: str, keep_malformed: bool = False
) -> DataFrame:
    """Parse the given top-level fields (default: all) into columns; fewer fields parse faster."""
    field_names = fields or DOCUMENT_FIELDS
    schema = ", ".join(f"{name} {DOCUMENT_FIELDS[name]}" for name in field_names)
    documents = parse_json_objects(
        texts, "body", schema, drop_malformed=not keep_malformed
    )
    if "shopping_cart" not in field_names:
        return documents
    # Spark nulls the whole cart if any entry isn't an object, so fall back to parsing each entry.
    raw_entries = F.from_json("body", "shopping_cart array<string>")["shopping_cart"]
    fallback_cart = F.when(
        ~F.col("malformed"),
        F.transform(raw_entries, lambda e: F.from_json(e, _CART_ENTRY_STRUCT)),
    )
    return documents.withColumn(
        "shopping_cart", F.coalesce("shopping_cart", fallback_cart)
    )


def transactions(documents: DataFrame) -> DataFrame:
    """Return one row per document, without deduplicating resent transactions."""
    return documents.select(
        "doc_no",
        "transaction_id",
        "customer.customer_id",
        parse_date("transaction_date").alias("transaction_date"),
        "shipping_method",
        finite_or_null(F.expr(build_parse_sql("total_amount", "double"))).alias(
            "total_amount"
        ),
    )


def _explode_cart_entries(documents: DataFrame) -> DataFrame:
    # A plain posexplode would add a filter on the cart's size, evaluating the cart twice.
    entries = documents.select(
        "*", F.posexplode_outer("shopping_cart").alias("line_no", "entry")
    )
    return entries.filter(F.col("line_no").isNotNull())


def transaction_items(documents: DataFrame) -> DataFrame:
    """Return one row per cart entry, with a zero-based ``line_no``."""
    return _explode_cart_entries(documents).select(
        "doc_no",
        "line_no",
        "transaction_id",
        "entry.product_id",
        F.expr(build_parse_sql("entry.quantity", "int")).alias("quantity"),
        finite_or_null(F.expr(build_parse_sql("entry.price", "double"))).alias("price"),
    )


def products(documents: DataFrame) -> DataFrame:
    """Return one row per product, with the attributes from its first cart entry."""
    entry = F.col("entry")
    records = _explode_cart_entries(documents).select(
        "doc_no",
        "line_no",
        "entry.product_id",
        F.coalesce(entry["vendor: "], entry["vendor"], F.lit("")).alias("vendor"),
        "entry.product_category",
        "entry.product_name",
    )
    sort_cols = ["doc_no", "line_no"]
    deduplicated = first_per_key(
        records.dropna(subset="product_id"), ["product_id"], sort_cols
    )
    return deduplicated.drop(*sort_cols).withColumn("vendor", strip_text("vendor"))


def customers(documents: DataFrame) -> DataFrame:
    """Return one row per customer, taken from their first document (``first_doc_no``)."""
    records = documents.select(F.col("doc_no").alias("first_doc_no"), "customer.*")
    return first_per_key(
        records.dropna(subset="customer_id"), ["customer_id"], ["first_doc_no"]
    )


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Standardize IDs, names, emails, phones and addresses; other columns pass through."""
    return contacts.withColumns(
        {
            "customer_id": strip_text("customer_id"),
            "name": title_text(strip_text("name")),
            "email": F.lower(strip_text("email")),
            "phone": digits_only("phone"),
            "address": collapse_whitespace("address"),
        }
    )


FLAT_TABLES = {
    "customers": customers,
    "transactions": transactions,
    "transaction_items": transaction_items,
    "products": products,
}


def run_normalize_transactions(
    spark: SparkSession, source: str, output: str, layout: str = "lines"
) -> DataFrame:
    """Flatten purchase documents into four CSV tables and quarantine malformed documents.

    See :func:`read_raw_documents` for ``layout``. Each document is parsed once for all outputs.
    Returns each ``output_name`` with the ``row_count`` written.
    """
    require_no_overlap(spark, output, source)
    parsed = parse_documents(
        read_raw_documents(spark, source, layout), keep_malformed=True
    )
    with cached(
        parsed.withColumn("body", F.when(F.col("malformed"), F.col("body")))
    ) as cached_df:
        documents = cached_df.filter(~F.col("malformed"))
        write_tasks = {
            name: partial(write_csv, flatten(documents), join_path(output, name))
            for name, flatten in FLAT_TABLES.items()
        }
        malformed = cached_df.filter("malformed").select("doc_no", "body")
        write_tasks["malformed"] = partial(
            write_json_lines, malformed, join_path(output, "malformed")
        )
        written_tables = run_concurrently(spark, write_tasks.values())
    return row_counts(dict(zip(write_tasks, written_tables)), "output_name")


def run_clean_contacts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Clean a customers CSV, in place unless a different output directory is given.

    An in-place run keeps a backup next to the cleaned directory and can be retried if interrupted.
    """

    def write_cleaned_contacts(path: str) -> DataFrame:
        return write_csv(
            clean_contacts(read_csv(spark, source, line_breaks=line_breaks)), path
        )

    if output is None or qualify_path(spark, output) == qualify_path(spark, source):
        rewrite_in_place(spark, source, write_cleaned_contacts)
        return read_csv(spark, source)
    require_no_overlap(spark, output, source)
    return write_cleaned_contacts(output)
