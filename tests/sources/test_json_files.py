import math

import pytest

from tablecraft.sources import json_files
from tests.support import assert_rows_equal, get_physical_plan, write_lines

# Synthetic test data: intentionally malformed records.
MALFORMED = [
    *("", " ", "null", "7", '"text"', "words", "[]", '[{"a": "x"}]'),
    *('{"a": "x"', '{"a": "x", "n": ', '{"a": "x"} more', '{"a": "x"}}', '{"a": "x"}]'),
    *('{"a": "x"}{"a": "y"}', '{"a": "x"}, {"a": "y"}', '{"a": "x"},', '{"a": "x",}'),
    *("{'a': 'x'}", '{a: "x"}', '{"a": NaN}', '{"a": tru, "n": 1}', '{"other": [1, }'),
    *(
        '{"a": "x"}],"_closed":true} junk',
        '{"a": "x"}],"b":[{}',
        '{"a": [1, tru], "n": 1}',
    ),
]
WELL_FORMED = {
    "{}": (None, None),
    ' {"a": "x\\u00e9\\n", "n": 1, "other": [{}]} ': ("xé\n", 1),
    '{"a": "x", "n": "many"}': ("x", None),
    '{"n": {"deep": 1}, "a": "x"}': ("x", None),
    '{"A": "x", "n": null}': (None, None),
    '{"a": "x", "a": "y"}': ("y", None),
    '{"a": "c", "k": 1, "k": 2, "n": "x", "cart": "x"}': ("c", None),
}


def test_reads_nested_directories_and_skips_malformed_lines(spark, folder):
    write_lines(
        folder("in", "2024", "01", "a.json"),
        {"id": 1},
        '{"id": 2',
        {"id": 3, "new": "x"},
    )
    write_lines(folder("in", "b.json"), {})
    assert_rows_equal(
        json_files.read_json_lines(spark, folder("in"), "id int"), [(1,), (3,), (None,)]
    )
    assert json_files.read_json_lines(spark, folder("in"), "id int").count() == 3
    assert json_files.read_json_lines(spark, folder("in")).dtypes == [
        ("id", "bigint"),
        ("new", "string"),
    ]


def test_write_overwrites_or_appends(table, folder):
    rows = [("", 0.1, 2**62), (None, math.nan, None), (None, None, None)]
    df = table("text string, x float, n bigint", *rows)
    json_files.write_json_lines(df, folder("out"))
    assert_rows_equal(json_files.write_json_lines(df, folder("out")), df)
    assert_rows_equal(
        json_files.write_json_lines(df, folder("out"), append=True), df.union(df)
    )


def test_partitioned_write_preserves_column_order(table, folder):
    df = table("year int, text string", (2023, "a"), (None, "b"))
    assert_rows_equal(
        json_files.write_json_lines(df, folder("out"), partition_by=["year"]), df
    )


def test_only_single_complete_object_is_well_formed(table):
    raw_df = table(
        "body string", *([text] for text in [*MALFORMED, *WELL_FORMED, None])
    )
    expected = [(text, True, None, None) for text in [*MALFORMED, None]]
    expected += [(text, False, *fields) for text, fields in WELL_FORMED.items()]
    assert_rows_equal(
        json_files.parse_json_objects(raw_df, "body", "a string, n int"), expected
    )


def test_tolerant_read_keeps_or_drops_malformed_lines(spark, folder):
    write_lines(folder("in", "day", "a.json"), {"id": 1}, '{"id": 2')
    all_df = json_files.read_json_tolerant(spark, folder("in"), "id int")
    assert_rows_equal(all_df, [(None, False, 1), ('{"id": 2', True, None)])
    valid_df = json_files.read_json_tolerant(
        spark, folder("in"), "id int", drop_malformed=True
    )
    assert_rows_equal(valid_df.select("id"), [(1,)])
    # Each record is parsed once and never reparsed by a filter. Only failures use the fallback parse.
    parse_nodes = [
        node for node in get_physical_plan(valid_df).splitlines() if "from_json" in node
    ]
    assert [node.count("from_json") for node in parse_nodes] == [1, 1]
    assert ["isnull(_typed" in node for node in parse_nodes] == [True, False]


def test_type_mismatch_nulls_only_affected_field(spark, folder):
    # Synthetic test data: values with intentional type mismatches.
    values = ["5", 2.0, 1e3, 2.5, "12f", "0x1p3", "n/a", [1], True]
    write_lines(
        folder("in", "a.json"),
        *({"id": "k", "n": value, "x": value} for value in values),
    )
    expected = [(5, 5.0), (2, 2.0), (1000, 1000.0), (None, 2.5), *[(None, None)] * 5]
    actual_df = json_files.read_json_lines(
        spark, folder("in"), "id string, n int, x double"
    )
    assert_rows_equal(actual_df, [("k", *row) for row in expected])


@pytest.mark.parametrize(
    "schema", ["a string", "cart array<struct<n: int>>, a struct<b: int>"]
)
def test_malformed_detection_is_independent_of_schema(table, schema):
    raw_df = table("body string", *zip([*MALFORMED, *WELL_FORMED]))
    parsed_df = json_files.parse_json_objects(raw_df, "body", schema)
    assert_rows_equal(
        parsed_df.filter("malformed").select("body"), list(zip(MALFORMED))
    )


def test_compressed_write_limits_records_per_file_for_parallel_reads(spark, folder):
    written_df = json_files.write_json_lines(
        spark.range(0, 200_001, 1, 1), folder(), compress=True
    )
    assert [file.endswith(".json.gz") for file in written_df.inputFiles()] == [
        True,
        True,
    ]
    assert_rows_equal(
        written_df.selectExpr("count(*)", "count(DISTINCT id)"), [(200_001, 200_001)]
    )
