import json
from datetime import date

import pytest

from tablecraft.plans import purchases
from tablecraft.sources import folders
from tablecraft.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows_equal, write_lines

# Synthetic test data, including the contact details and malformed values.
ADDRESS = '1 "Elm" Lane,\n Apt 2'
DOCUMENTS = [
    {
        "transaction_id": "t1",
        "customer": {"customer_id": "c", "name": None, "address": ADDRESS},
        "transaction_date": "2024-02-29",
        "total_amount": 12.5,
        "shopping_cart": [
            {
                "product_id": "p",
                "vendor: ": " Ash\xa0",
                "vendor": "Oak",
                "quantity": 2,
                "price": 1,
            },
            {"product_id": "p", "product_name": "later", "quantity": "many"},
        ],
    },
    {
        "transaction_id": "t1",
        "customer": {"customer_id": "c", "name": "Later"},
        "transaction_date": "2023-02-29",
        "total_amount": "unknown",
        "shopping_cart": [
            7,
            {"product_id": "q", "vendor: ": None, "vendor": "Oak"},
            {"product_id": "r"},
        ],
    },
    {"transaction_id": "t3", "customer": "nobody", "shopping_cart": []},
]
TRUNCATED_JSON = (
    '{"transaction_id": "t4", "shopping_cart": [{"product_id": "lost"}], "cus'
)


@pytest.fixture
def documents(table):
    bodies = [*map(json.dumps, DOCUMENTS), TRUNCATED_JSON]
    return purchases.parse_documents(
        table(purchases.RAW_DOCUMENT_SCHEMA, *enumerate(bodies, start=1))
    )


def test_unparseable_field_nulls_only_its_own_column(documents):
    assert_rows_equal(
        purchases.transactions(documents).drop("shipping_method"),
        [
            (1, "t1", "c", date(2024, 2, 29), 12.5),
            (2, "t1", "c", None, None),
            (3, "t3", None, None, None),
        ],
    )


def test_cart_explodes_to_one_row_per_item(documents):
    assert_rows_equal(
        purchases.transaction_items(documents).drop("transaction_id", "price"),
        [
            (1, 0, "p", 2),
            (1, 1, "p", None),
            (2, 0, None, None),
            (2, 1, "q", None),
            (2, 2, "r", None),
        ],
    )


def test_deduplication_keeps_first_record_even_with_nulls(documents):
    products = purchases.products(documents).drop("product_category")
    assert_rows_equal(
        products, [("p", "Ash", None), ("q", "Oak", None), ("r", "", None)]
    )
    assert_rows_equal(
        purchases.customers(documents), [(1, "c", None, None, None, ADDRESS)]
    )


@pytest.mark.parametrize(
    ("layout", "lines"),
    [("lines", DOCUMENTS), ("array", [json.dumps(DOCUMENTS, indent=2)])],
)
def test_json_lines_and_array_layouts_produce_same_tables(spark, folder, layout, lines):
    write_lines(folder("in", "a.json"), *lines)
    write_lines(folder("in", "later", "b.json"), TRUNCATED_JSON)
    counts = purchases.run_normalize_transactions(
        spark, folder("in"), folder("out"), layout
    )
    expected = {
        "customers": 1,
        "transactions": 3,
        "transaction_items": 5,
        "products": 3,
        "malformed": 1,
    }
    assert dict(counts.collect()) == expected
    assert_rows_equal(
        read_csv(spark, folder("out", "customers")),
        [("1", "c", None, None, None, ADDRESS)],
    )
    assert (
        spark.read.json(folder("out", "malformed")).first().body.strip()
        == TRUNCATED_JSON
    )


def test_contacts_are_cleaned_in_place_and_remain_strings(spark, table, folder):
    schema = (
        "customer_id string, name string, email string, phone string, address string"
    )
    raw = (" 007\t", " o'vex lum-TAM 3rd", " A@B.Example ", "(055) 501-00 x2", ADDRESS)
    write_csv(
        table(schema, raw, ("007", None, None, "none", None)), folder("customers")
    )
    expected = (
        "007",
        "O'Vex Lum-Tam 3Rd",
        "a@b.example",
        "055501002",
        '1 "Elm" Lane, Apt 2',
    )
    for output_path in (None, folder("customers") + "/"):
        cleaned = purchases.run_clean_contacts(spark, folder("customers"), output_path)
        assert_rows_equal(cleaned, [expected, ("007", None, None, "", None)])


@pytest.mark.parametrize("renames", [0, 1])
def test_interrupted_in_place_cleaning_can_be_rerun(
    spark, table, folder, monkeypatch, renames
):
    schema = (
        "customer_id string, name string, email string, phone string, address string"
    )
    write_csv(table(schema, {"customer_id": " 7", "name": "ann"}), folder("in"))
    allowed_renames = [folders._rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(folders, "_rename", lambda *paths: allowed_renames.pop()(*paths))
        purchases.run_clean_contacts(spark, folder("in"))
    assert_rows_equal(
        purchases.run_clean_contacts(spark, folder("in")),
        [("7", "Ann", None, None, None)],
    )


def test_numeric_parsing_validates_syntax(table):
    cart = [{"quantity": 2.0, "price": "12f"}, {"quantity": 2.5, "price": "1e1"}]
    body = json.dumps({"total_amount": "3d", "shopping_cart": cart})
    documents = purchases.parse_documents(
        table(purchases.RAW_DOCUMENT_SCHEMA, (1, body))
    )
    items = purchases.transaction_items(documents).select("quantity", "price")
    assert_rows_equal(items, [(2, None), (None, 10.0)])
    assert purchases.transactions(documents).first().total_amount is None
