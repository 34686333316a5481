import json

from tablecraft.session import session_settings
from tablecraft.sources.json_texts import read_json_texts
from tests.support import assert_rows_equal, write_lines


def test_lines_are_numbered_across_files_and_splits(spark, folder):
    lines = [f"line {number}" for number in range(1, 301)]
    write_lines(folder("in", "b", "late.json"), *lines[200:])
    write_lines(folder("in", "a.json"), *lines[:200])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows_equal(
            read_json_texts(spark, folder("in")), list(enumerate(lines, start=1))
        )


def test_array_files_yield_one_row_per_element(spark, folder):
    write_lines(folder("in", "a.json"), json.dumps([{"id": 1}, {"id": [2]}], indent=2))
    write_lines(folder("in", "b.json"), '[{"id": 3')
    raw_df = read_json_texts(spark, folder("in"), arrays=True)
    assert_rows_equal(raw_df, [(1, '{"id":1}'), (2, '{"id":[2]}'), (3, '[{"id": 3\n')])


def test_line_numbers_are_stable_when_split_size_changes(spark, folder):
    write_lines(folder("in", "a.json"), *({"n": n} for n in range(50)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        raw_df = read_json_texts(spark, folder("in"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "70"}):
        assert_rows_equal(raw_df, [(n + 1, json.dumps({"n": n})) for n in range(50)])


def test_array_is_splittable_and_truncation_affects_only_last_element(spark, folder):
    edge_cases = ['a, "b", [c', "}, {", "back\\", '\\", ]', "é,😀"]
    documents = [
        {"n": n, "text": edge_cases[n % 5], "in": [{"x": [1, 2]}, {}]}
        for n in range(95)
    ]
    documents += edge_cases
    # Synthetic test data: an intentionally truncated array.
    write_lines(folder("in", "a.json"), json.dumps(documents)[:-1] + ', {"n": 100, "te')
    write_lines(folder("in", "b.json"), "[]")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        *valid_rows, truncated_row = sorted(
            read_json_texts(spark, folder("in"), arrays=True).collect()
        )
    actual = [
        (number, json.loads(body) if number <= 95 else body)
        for number, body in valid_rows
    ]
    assert actual == list(enumerate(documents, start=1))
    assert tuple(truncated_row) == (101, ' {"n": 100, "te\n')
