import math
from datetime import date
from pathlib import Path

import pytest

from tablecraft.session import session_settings
from tablecraft.sources.csv_files import read_csv, read_csv_by_name, write_csv
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal, write_lines

EDGE_CASE_TEXTS = [
    *(None, "", " ", " padded\t", "text", "Null", "\\N", "#1", "é中"),
    *(
        '"',
        '""',
        'say "hi", then',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "x" * 50_000,
    ),
]


def test_edge_case_values_round_trip(table, folder):
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2] * 4
    rows = [
        (text, number, date(2024, 2, 29), text)
        for text, number in zip(EDGE_CASE_TEXTS, numbers)
    ]
    df = table("text string, number double, day date, last string", *rows, [None] * 4)
    assert_rows_equal(write_csv(df.coalesce(2), folder("out")), df)


def test_single_column_nulls_round_trip(table, folder):
    df = table("text string", ["a"], [None], [""], [None])
    assert_rows_equal(write_csv(df.coalesce(1), folder("out")), df)


def test_overwrite_with_empty_dataframe_is_readable(table, folder):
    df = table("a int, b string", (1, "x"))
    write_csv(df, folder("out"))
    assert_rows_equal(write_csv(df.limit(0), folder("out")), [])


def test_headerless_file_with_byte_order_mark_and_null_marker(spark, folder):
    Path(folder("p.csv")).write_text(
        '1,"Tea,\ngreen ",Null\r\n2,Null,2.5', encoding="utf-8-sig"
    )
    schema = "id int, name string, price double"
    products_df = read_csv(
        spark,
        folder("p.csv"),
        schema,
        header=False,
        null_value="Null",
        line_ending="\r\n",
    )
    assert_rows_equal(products_df, [(1, "Tea,\ngreen ", None), (2, None, 2.5)])


@pytest.mark.parametrize("line_breaks", [True, False])
def test_columns_are_strings_unless_types_are_inferred(spark, folder, line_breaks):
    write_lines(folder("in.csv"), "zip,rate", "01234,0.5")
    assert_rows_equal(
        read_csv(spark, folder("in.csv"), line_breaks=line_breaks), [("01234", "0.5")]
    )
    inferred_df = read_csv(
        spark, folder("in.csv"), infer_types=True, line_breaks=line_breaks
    )
    assert_rows_equal(inferred_df, [(1234, 0.5)])


@pytest.mark.parametrize("lines", [("b,a", "1,2"), ("a,b", "1,two"), ("a,b", "1")])
def test_mismatched_header_or_malformed_row_raises(spark, folder, lines):
    write_lines(folder("in.csv"), *lines)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_csv(spark, folder("in.csv"), "a int, b int").collect()


def test_matches_columns_by_normalized_name_in_any_order(spark, folder):
    write_lines(folder("in.csv"), "Zip.Code,Long-term Debt,HouseID", "01234,0.5,7")
    schema = "house_id int, long_term_debt double"
    actual_df = read_csv_by_name(spark, folder("in.csv"), schema)
    assert actual_df.columns == ["house_id", "long_term_debt", "Zip.Code"]
    assert_rows_equal(actual_df, [(7, 0.5, "01234")])

    with pytest.raises(ValueError, match="lacks the columns .'rooms'"):
        read_csv_by_name(spark, folder("in.csv"), "rooms int")
    lenient_df = read_csv_by_name(
        spark, folder("in.csv"), "rooms int", allow_missing=True
    )
    assert_rows_equal(lenient_df.select("rooms"), [(None,)])


def test_reads_file_with_unnamed_index_column(spark, folder):
    write_lines(folder("in.csv"), ",price", "0,9.5")
    assert_rows_equal(
        read_csv_by_name(spark, folder("in.csv"), "price double"), [(9.5, "0")]
    )


@pytest.mark.parametrize(
    ("last_text", "line_breaks"), [('say "hi", then', False), ("a\nb", True)]
)
def test_file_is_splittable_unless_multiline(
    spark, table, folder, last_text, line_breaks
):
    schema = "id int, text string"
    rows = list(enumerate([None, "", " padded "] * 200 + [last_text]))
    write_csv(table(schema, *rows), folder("in"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = read_csv_by_name(spark, folder("in"), schema, line_breaks)
        assert_rows_equal(actual_df, rows)
        num_partitions = actual_df.selectExpr("spark_partition_id()").distinct().count()
    assert (num_partitions == 1) == line_breaks


@pytest.mark.parametrize("copies", [1, 500])
def test_mixed_line_endings_and_whitespace_rows_parse_consistently_at_any_size(
    spark, folder, copies
):
    Path(folder("in.csv")).write_bytes(
        b"churn\n" + b'Yes\nYes\r\n  \n"a\r\nb"\r\n"c"\n' * copies
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = read_csv(spark, folder("in.csv"))
        assert_rows_equal(
            actual_df, [["Yes"], ["Yes\r"], ["  "], ["a\r\nb"], ["c"]] * copies
        )
