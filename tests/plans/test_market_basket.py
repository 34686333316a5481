import pytest

from tablecraft.plans import market_basket
from tablecraft.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def lines(table):
    purchases = [
        (1, " TEA\t", 1),
        (1, "MUG, big", 1),
        (2, "TEA", 2),
        (2, "MUG, big", 1),
        (3, "TEA", 1),
    ]
    return table(
        market_basket.ORDER_LINE_SCHEMA,
        *((*line, "High", "Satisfied", "North", "Home") for line in purchases),
        (4, "tea", -1, "Critical", "satisfied", None, "Office"),
    )


def test_job_writes_encoded_lines_baskets_and_rules(spark, lines, folder):
    write_csv(lines, folder("in"))
    rules = market_basket.run_market_basket(
        spark, folder("in"), folder("out"), min_support=0.5
    )
    assert collect_rows(rules) == [
        ("MUG, big", "TEA", 0.5, 1, 4 / 3),
        ("TEA", "MUG, big", 0.5, 2 / 3, 4 / 3),
    ]

    baskets = read_csv(spark, folder("out", "baskets")).select("basket")
    assert_rows_equal(baskets, [("MUG, big|TEA",), ("MUG, big|TEA",), ("TEA",), ("",)])
    returned_item = (
        read_csv(spark, folder("out", "encoded_lines")).filter("order_id = '4'").first()
    )
    assert list(returned_item.asDict().items())[3:] == [
        *(
            ("priority_code", None),
            ("satisfaction_code", None),
            ("order_region_North", "0"),
        ),
        *(("order_segment_Home", "0"), ("order_segment_Office", "1")),
    ]


def test_presence_matrix_marks_returned_products_absent(lines):
    presence = market_basket.build_presence_matrix(
        market_basket.build_quantity_matrix(lines)
    )
    assert presence.columns == ["order_id", "MUG, big", "TEA", "tea_2"]
    assert_rows_equal(
        presence.filter("order_id > 2"),
        [(3, False, True, False), (4, False, False, False)],
    )


def test_product_columns_are_unaffected_by_sql_variable_substitution(table):
    lines = table(
        "order_id bigint, product_name string, quantity int",
        (1, "a${x}", 2),
        (2, "a", 1),
    )
    presence = market_basket.build_presence_matrix(
        market_basket.build_quantity_matrix(lines)
    )
    assert_rows_equal(presence, [(1, False, True), (2, True, False)])


def test_matrix_supports_high_product_cardinality(spark, folder):
    columns = [
        "id % 2 AS order_id",
        "format_string('%05d', id) AS product_name",
        "1 AS quantity",
    ]
    matrix = market_basket.write_matrices(
        spark.range(10_001).selectExpr(*columns), folder()
    )
    assert_rows_equal(matrix, [(0, "1,0," * 5000 + "1"), (1, "0,1," * 5000 + "0")])
    csv_lines = {row.value for row in spark.read.text(folder("presence")).collect()}
    assert "0," + "true,false," * 5000 + "true" in csv_lines
    assert {line.count(",") for line in csv_lines} == {10_001}


def test_normalization_moves_names_to_lookup_tables_unchanged(spark, table, folder):
    names = ["b", " b", "B", "", None, "b"]
    rows = (
        {"quantity": 1, "product_name": name, "order_region": "North"} for name in names
    )
    write_csv(table(market_basket.ORDER_LINE_SCHEMA, *rows), folder("in"))
    product_ids = {"": 1, " b": 2, "B": 3, "b": 4}
    assert_rows_equal(
        market_basket.run_normalize_order_lines(spark, folder("in"), folder("out")),
        [
            (None, 1, product_ids.get(name), name, 1, "North", None, None)
            for name in names
        ],
    )
    assert "product_name" not in read_csv(spark, folder("out", "order_lines")).columns
