"""Test column pruning and predicate pushdown in the reports' Parquet scans."""

import re

import pytest

from tablecraft.reports import clickstream, housing, sensors, subscribers
from tablecraft.session import session_settings
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("report", "columns", "pushed"),
    [
        (clickstream.plays_by_hour, {"ts", "page"}, "EqualTo(page,NextSong)"),
        (clickstream.most_played_artist, {"artist", "page"}, "EqualTo(page,NextSong)"),
        (
            clickstream.plays_between_home_visits,
            {"user_id", "ts", "page"},
            "EqualTo(page,Home)",
        ),
        (sensors.unregistered_senders, {"user_email", "email"}, ""),
        (subscribers.population_by_state, {"state_name", "churn", "population"}, ""),
        (
            housing.listed_houses,
            {"house_id", "price", "is_luxury", "square_footage"},
            "In(house_id",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, data_dir, report, columns, pushed
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(report(spark, data_dir))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert all(
        pushed in filters for filters in re.findall(r"PushedFilters: (.*)", plan)
    )
