"""Queries over the web shop's purchase documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans import purchases
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.scratch import generate_scratch_path
from tablecraft.sources.tables import read_table, table_path


def _read_documents(
    spark: SparkSession, data_dir: str, *fields: str, **options: bool
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "purchase_docs", purchases.RAW_DOCUMENT_SCHEMA)
    return purchases.parse_documents(raw_df, *fields, **options)


SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
PADDING_PATTERN = f"^{SPACE_PATTERN}|{SPACE_PATTERN}$"

DOCUMENTS_CTE = """
WITH parsed AS MATERIALIZED (
    SELECT doc_no, body,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{]') THEN body::JSON END
               AS doc
    FROM purchase_docs
), docs AS (
    SELECT doc_no, doc FROM parsed WHERE doc IS NOT NULL
), carts AS (
    SELECT doc_no, doc ->> 'transaction_id' AS transaction_id,
           json_extract(doc, '$.shopping_cart[*]') AS cart
    FROM docs
), entries AS (
    SELECT doc_no, (generate_subscripts(cart, 1) - 1)::INT AS line_no, transaction_id,
           unnest(cart) AS entry
    FROM carts
)
"""


def purchase_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into a transaction row with its customer ID."""
    return purchases.transactions(
        _read_documents(spark, data_dir, *purchases.HEADER_FIELDS)
    )


PURCHASE_HEADERS_SQL = f"""{DOCUMENTS_CTE}
SELECT doc_no, doc ->> 'transaction_id' AS transaction_id,
       doc ->> '$.customer.customer_id' AS customer_id,
       try_strptime(doc ->> 'transaction_date', '%Y-%m-%d')::DATE AS transaction_date,
       doc ->> 'shipping_method' AS shipping_method,
       try_cast(doc ->> 'total_amount' AS DOUBLE) AS total_amount
FROM docs
"""


def purchase_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode shopping carts into one row per line item."""
    return purchases.transaction_items(
        _read_documents(spark, data_dir, "transaction_id", "shopping_cart")
    )


PURCHASE_CART_LINES_SQL = f"""{DOCUMENTS_CTE}
SELECT doc_no, line_no, transaction_id, entry ->> 'product_id' AS product_id,
       try_cast(entry ->> 'quantity' AS INT) AS quantity,
       try_cast(entry ->> 'price' AS DOUBLE) AS price
FROM entries
"""


def purchase_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products from carts and deduplicate by product ID, keeping the first occurrence."""
    return purchases.products(_read_documents(spark, data_dir, "shopping_cart"))


PURCHASE_PRODUCTS_SQL = f"""{DOCUMENTS_CTE}
SELECT entry ->> 'product_id' AS product_id,
       regexp_replace(
           coalesce(entry ->> '$."vendor: "', entry ->> 'vendor', ''), '{PADDING_PATTERN}', '', 'g'
       ) AS vendor,
       entry ->> 'product_category' AS product_category, entry ->> 'product_name' AS product_name
FROM entries
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY doc_no, line_no) = 1
"""


def json_tolerant_scan(
    spark: SparkSession, data_dir: str, drop_malformed: bool = False
) -> DataFrame:
    """Parse JSON records, flagging malformed ones and preserving their raw text.

    If ``drop_malformed`` is true, malformed records are dropped instead.
    """
    fields = ("transaction_id", "shopping_cart")
    cart = F.col("shopping_cart")
    return _read_documents(
        spark, data_dir, *fields, keep_malformed=not drop_malformed
    ).select(
        "doc_no",
        "malformed",
        "transaction_id",
        F.array_size(cart).alias("cart_size"),
        F.when(F.col("malformed"), F.col("body")).alias("corrupt_body"),
    )


JSON_TOLERANT_SCAN_SQL = f"""{DOCUMENTS_CTE}
SELECT doc_no, doc IS NULL AS malformed, doc ->> 'transaction_id' AS transaction_id,
       CASE json_type(doc, 'shopping_cart')
           WHEN 'ARRAY' THEN json_array_length(doc, 'shopping_cart')::INT
       END AS cart_size,
       CASE WHEN doc IS NULL THEN body END AS corrupt_body
FROM parsed
"""


def normalize_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write four normalized CSV tables and the malformed documents; return written row counts."""
    output = output or generate_scratch_path(spark, "purchases")
    source_path = table_path(data_dir, "purchase_docs")
    return purchases.run_normalize_transactions(spark, source_path, output, "parquet")


NORMALIZE_TRANSACTIONS_SQL = f"""{DOCUMENTS_CTE}
SELECT 'customers' AS output_name, count(DISTINCT doc ->> '$.customer.customer_id') AS row_count
FROM docs
UNION ALL SELECT 'transactions', count(*) FROM docs
UNION ALL SELECT 'transaction_items', count(*) FROM entries
UNION ALL SELECT 'products', count(DISTINCT entry ->> 'product_id') FROM entries
UNION ALL SELECT 'malformed', count(*) FROM parsed WHERE doc IS NULL
"""


def clean_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the customers to CSV, then standardize their contact details in place."""
    output = output or generate_scratch_path(spark, "customers")
    write_csv(purchases.customers(_read_documents(spark, data_dir, "customer")), output)
    cleaned_df = purchases.run_clean_contacts(spark, output)
    return cleaned_df.withColumn("first_doc_no", F.col("first_doc_no").cast("bigint"))


CLEAN_CONTACTS_SQL = rf"""{DOCUMENTS_CTE}, raw AS (
    SELECT doc_no AS first_doc_no, doc ->> '$.customer.customer_id' AS customer_id,
           doc ->> '$.customer.name' AS name, doc ->> '$.customer.email' AS email,
           doc ->> '$.customer.phone' AS phone, doc ->> '$.customer.address' AS address
    FROM docs
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY doc_no) = 1
), stripped AS (
    SELECT first_doc_no,
           regexp_replace(COLUMNS(* EXCLUDE first_doc_no), '{PADDING_PATTERN}', '', 'g')
    FROM raw
)
SELECT first_doc_no, customer_id,
       array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(name, '\pL+|\PL+')], ''
       ) AS name,
       lower(email) AS email, regexp_replace(phone, '\P{{Nd}}', '', 'g') AS phone,
       regexp_replace(address, '{SPACE_PATTERN}', ' ', 'g') AS address
FROM stripped
"""
