import os
from datetime import date
from functools import partial

import pytest

from tablecraft.operators.quality import QualityError
from tablecraft.plans import warehouse
from tablecraft.plans.clickstream import LOG_SCHEMA
from tablecraft.plans.star_schema import TABLE_SCHEMAS
from tablecraft.plans.warehouse import Warehouse
from tests.records import DAY_MS, MONDAY_MS, SONG, play, rename_to_source_fields
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal, write_lines

MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)


@pytest.fixture
def paths(folder):
    """Return the log path template, songs path and warehouse path.

    Tuesday's batch includes a late-arriving play event from Monday.
    """
    write_lines(
        folder("log", str(MONDAY), "a.json"),
        play(),
        play(user_id=""),
        play(page="Home"),
    )
    tuesday_play = play(ts=MONDAY_MS + DAY_MS, user_id="8", song="Unknown")
    write_lines(
        folder("log", str(TUESDAY), "a.json"),
        tuesday_play,
        play(),
        play(session_id=None),
    )
    write_lines(folder("songs", "A", "B", "a.json"), SONG, {"title": "No ids"})
    return folder("log", "{date}"), folder("songs"), folder("warehouse")


def test_full_load_is_idempotent(spark, paths, name):
    expected = [
        *(("staging_events", 6, 0), ("staging_songs", 2, 0), ("songplays", 3, 2)),
        *(("users", 2, 1), ("songs", 1, 1), ("artists", 1, 1), ("time", 2, 0)),
    ]
    for _ in range(2):
        assert_rows_equal(warehouse.run_star_load(spark, *paths, name), expected)


def test_source_read_failure_preserves_star_schema_tables(spark, paths, folder, name):
    warehouse.run_star_load(spark, *paths, name)
    with pytest.raises(SPARK_EXCEPTIONS):
        warehouse.run_star_load(spark, folder("mistyped", "{date}"), *paths[1:], name)

    checks = [
        {
            "name": "plays",
            "sql": f"SELECT count(*) FROM {name}.songplays",
            "expected": 3,
        },
        {"name": "title", "sql": f"SELECT title FROM {name}.songs", "expected": "Blue"},
    ]
    results = warehouse.run_star_checks(spark, paths[-1], name, checks)
    assert_rows_equal(
        results.select("check_name", "actual"), [("plays", "3"), ("title", "Blue")]
    )


def test_backfill_batch_overwrites_only_its_own_fact_rows(spark, paths, folder, name):
    backfill = partial(warehouse.run_star_backfill, spark, *paths, database=name)
    assert_rows_equal(backfill(TUESDAY), [(MONDAY, 1, 1, 1), (TUESDAY, 1, 0, 1)])
    spark.sql(f"DROP DATABASE {name} CASCADE")
    assert_rows_equal(backfill(MONDAY), [(MONDAY, 2, 2, 1), (TUESDAY, 1, 0, 1)])

    write_lines(folder("log", str(MONDAY), "a.json"), play(page="Home"))
    assert_rows_equal(
        backfill(MONDAY, date.max), [(MONDAY, 1, 1, 1), (TUESDAY, 1, 0, 1)]
    )
    dwh = Warehouse(spark, paths[-1], name)
    row_counts = [
        dwh.read(table).count() for table in ("users", "songs", "artists", "time")
    ]
    assert row_counts == [2, 1, 1, 2]


def test_backfill_raises_for_date_without_source_data(spark, paths, name):
    with pytest.raises(FileNotFoundError):
        warehouse.run_star_backfill(spark, *paths, date(2020, 1, 1), database=name)


def test_existing_null_key_fails_load(spark, table, paths, name):
    dwh = Warehouse(spark, paths[-1], name)
    dwh.create("users")
    dwh.replace_dimension("users", table(TABLE_SCHEMAS["users"], {}))
    with pytest.raises(QualityError, match="users: expected 0, found 1"):
        warehouse.run_star_backfill(spark, *paths, MONDAY, database=name)
    with pytest.raises(QualityError, match="users: expected 0, found 1"):
        warehouse.run_star_checks(spark, paths[-1], name)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_latest_play_regardless_of_batch_order(table, folder, order):
    batches = [
        [play(ts=5, item_in_session=2, plan_level="free"), play(user_id="8", ts=None)],
        [
            play(ts=5, item_in_session=1, plan_level="paid"),
            play(ts=None),
            play(user_id="", ts=9),
        ],
    ]
    for index in order:
        listeners = warehouse.upsert_listeners(
            table(LOG_SCHEMA, *batches[index]), folder("t")
        )
    assert_rows_equal(
        listeners.select("user_id", "plan_level", "last_ts"),
        [(7, "free", 5), (8, None, None)],
    )


def test_renamed_source_fields_require_field_mapping(spark, folder, name):
    log_mapping = {"user_id": "userId", "session_id": "sessionId"}
    write_lines(
        folder("log", str(MONDAY), "a.json"),
        rename_to_source_fields(play(), log_mapping),
    )
    write_lines(folder("songs", "a.json"), {**SONG, "year": 1999})
    paths = folder("log", "{date}"), folder("songs"), folder("warehouse")
    with pytest.raises(ValueError, match="'user_id', 'session_id'"):
        warehouse.run_star_load(spark, *paths, name)

    warehouse.run_star_load(spark, *paths, name, log_mapping, {"release_year": "year"})
    joined = spark.table(f"{name}.songplays").join(
        spark.table(f"{name}.songs"), "song_id"
    )
    assert_rows_equal(
        joined.select("user_id", "release_year", "run_date"), [(7, 1999, MONDAY)]
    )
    listeners = warehouse.run_listener_upsert(
        spark, folder("log"), folder("t"), log_mapping
    )
    assert_rows_equal(listeners.select("user_id"), [(7,)])


def test_empty_sources_load_zero_rows(spark, folder, name):
    for source in ("log", "songs"):
        os.mkdir(folder(source))
    paths = folder("log", "{date}"), folder("songs"), folder("warehouse")
    counts = warehouse.run_star_load(spark, *paths, name)
    assert_rows_equal(counts, [(table, 0, 0) for table in TABLE_SCHEMAS])
