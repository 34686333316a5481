import pytest

from tablecraft.plans.discovery import run_inferred_load
from tests.support import assert_rows_equal, write_lines


def test_csv_schema_inference_uses_all_records(spark, folder):
    write_lines(folder("in", "a.csv"), "n,x,code,none", "1,1,7,", ",NaN,8,")
    write_lines(folder("in", "b.csv"), "n,x,code,none", "5,2.5,x9,")
    assert_rows_equal(
        run_inferred_load(spark, folder("in"), "csv", folder("out")),
        [
            ("n", "integer", 2, 1.0, 3.0, 5.0),
            ("x", "floating", 2, 1.0, 1.75, 2.5),
            ("code", "text", 3, None, None, None),
        ],
    )
    assert spark.read.parquet(folder("out")).dtypes[:2] == [
        ("n", "int"),
        ("x", "double"),
    ]


def test_json_inference_keeps_quoted_numbers_as_text_and_merges_schemas(spark, folder):
    write_lines(folder("in", "a.json"), {"id": "7"}, {"id": ""})
    write_lines(folder("in", "later", "b.json"), {"n": 2})
    assert_rows_equal(
        run_inferred_load(spark, folder("in"), "json", folder("out")),
        [("id", "text", 2, None, None, None), ("n", "integer", 1, 2.0, 2.0, 2.0)],
    )


def test_empty_files_yield_no_columns_and_unsupported_format_is_rejected(spark, folder):
    write_lines(folder("in", "a.json"))
    assert_rows_equal(run_inferred_load(spark, folder("in"), "json", folder("out")), [])
    with pytest.raises(ValueError, match="csv or json"):
        run_inferred_load(spark, folder("in"), "xml", folder("out"))
