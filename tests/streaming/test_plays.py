from datetime import datetime
from functools import partial

import pytest

from tablecraft.plans.clickstream import LOG_SCHEMA
from tablecraft.plans.star_schema import CATALOG_SCHEMA
from tablecraft.sources.snapshots import SnapshotTable
from tablecraft.sources.tables import as_struct
from tablecraft.streaming import plays
from tests.records import (
    DAY_MS,
    HOUR_MS,
    MONDAY_MS,
    SONG,
    play,
    rename_to_source_fields,
)
from tests.support import assert_rows_equal, write_lines


def test_appends_each_new_file_to_fact_table(spark, table, folder, lose_last_commit):
    table(CATALOG_SCHEMA, SONG).write.parquet(folder("songs"))
    run = partial(
        plays.ingest_play_fact, spark, *map(folder, ("in", "songs", "out", "progress"))
    )
    write_lines(folder("in", "1.json"), play(), play(page="Home"))
    run()
    lose_last_commit()
    write_lines(folder("in", "2.json"), play(), play(song="Unknown", user_id=""))
    assert_rows_equal(
        run().select("user_id", "song_id"), [(7, "S1"), (7, "S1"), (None, None)]
    )


def test_late_plays_are_counted_once_by_event_hour(spark, folder, lose_last_commit):
    run = partial(
        plays.count_hourly_plays, spark, *map(folder, ("in", "out", "progress"))
    )
    write_lines(
        folder("in", "1.json"), play(), play(ts=MONDAY_MS + 30 * DAY_MS), play(ts=None)
    )
    run()
    write_lines(folder("in", "2.json"), play(ts=MONDAY_MS + HOUR_MS - 1))
    run()
    lose_last_commit()
    assert_rows_equal(run(), [(datetime(2024, 12, 30), 2), (datetime(2025, 1, 29), 1)])


def test_stream_does_not_modify_caller_session_config(spark, folder, monkeypatch):
    observed_values = []
    get_shuffle_partitions = partial(spark.conf.get, "spark.sql.shuffle.partitions")
    original_replace = SnapshotTable.replace

    def replace_spy(snapshot, df):
        observed_values.append(get_shuffle_partitions())
        return original_replace(snapshot, df)

    monkeypatch.setattr(SnapshotTable, "replace", replace_spy)
    write_lines(folder("in", "1.json"), {"event": play()})
    json_paths = [f"$.event.{name}" for name in as_struct(LOG_SCHEMA).names]
    counts_df = plays.count_hourly_plays(
        spark, *map(folder, ("in", "out", "progress")), None, json_paths
    )
    assert_rows_equal(counts_df, [(datetime(2024, 12, 30), 1)])
    assert observed_values == [get_shuffle_partitions()]


def test_loads_star_schema_incrementally_with_field_mapping(
    spark, folder, lose_last_commit
):
    field_mapping = {"user_id": "userId", "plan_level": "level"}
    load = partial(plays.stream_star_load, spark, *map(folder, ("in", "songs", "star")))
    run = partial(load, log_fields=field_mapping, song_fields={"release_year": "year"})
    write_lines(folder("songs", "a.json"), {**SONG, "year": 1999}, {"title": "No ids"})
    first_batch = [
        play(plan_level="free"),
        play(user_id=""),
        play(session_id=None, user_id="8"),
    ]
    write_lines(
        folder("in", "1.json"),
        *(rename_to_source_fields(event, field_mapping) for event in first_batch),
    )
    with pytest.raises(ValueError, match="user_id"):
        load()
    run()

    second_batch = [
        play(),
        play(ts=MONDAY_MS + HOUR_MS, plan_level="paid", song="Unknown"),
    ]
    write_lines(
        folder("in", "2.json"),
        *(rename_to_source_fields(event, field_mapping) for event in second_batch),
    )
    run()
    lose_last_commit()
    matched_row = (7, 1, "S1", datetime(2024, 12, 30), 1999, "paid")
    assert_rows_equal(
        run(),
        [
            matched_row,
            matched_row,
            (7, 1, None, datetime(2024, 12, 30, 1), None, "paid"),
        ],
    )
    read_table = partial(plays.read_streamed_table, spark, folder("star"))
    assert [
        read_table(name).count() for name in ("users", "songs", "artists", "time")
    ] == [2, 1, 1, 2]
