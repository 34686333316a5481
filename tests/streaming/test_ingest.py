import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.cleaning import enforce_rules
from tablecraft.streaming.ingest import append_exactly_once, read_json_stream
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal, write_lines


def test_failed_batch_is_replayed_without_data_loss_or_duplicates(spark, folder):
    def run(rules):
        stream_df = enforce_rules(
            read_json_stream(spark, folder("in"), "id int", files_per_batch=2), rules
        )
        return append_exactly_once(stream_df, folder("out"), folder("progress"), "json")

    for row_id in range(4):
        write_lines(folder("in", f"{row_id}.json"), {"id": row_id})
        os.utime(folder("in", f"{row_id}.json"), (1e9 + row_id, 1e9 + row_id))
    with pytest.raises(SPARK_EXCEPTIONS):
        run({"stop": F.col("id") == 3})
    assert list(Path(folder("out")).glob("*.json"))
    assert_rows_equal(run({}), [(row_id,) for row_id in range(4)])


def test_maps_source_field_names_to_schema_columns(spark, folder):
    write_lines(folder("in", "a.json"), {"timeStamp": 7, "x": 1})
    schema = "time_stamp bigint, x int"
    field_mapping = {"time_stamp": "timeStamp"}
    stream_df = read_json_stream(spark, folder("in"), schema, field_names=field_mapping)
    written_df = append_exactly_once(
        stream_df, folder("out"), folder("progress"), "json"
    )
    assert_rows_equal(written_df.select("time_stamp", "x"), [(7, 1)])
