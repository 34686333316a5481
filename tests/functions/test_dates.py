from datetime import date, datetime, timedelta

from tablecraft.functions import dates
from tests.support import collect_rows


def test_epoch_ms_to_timestamp_truncates_to_utc_seconds(table):
    dst_gap_ms = 1_710_037_800_999
    df = table("ms bigint", [1513720872284], [dst_gap_ms], [-1], [2**63 - 1], [None])
    assert [
        row[0] for row in collect_rows(df.select(dates.epoch_ms_to_timestamp("ms")))
    ] == [
        datetime(2017, 12, 19, 22, 1, 12),
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
        None,
    ]


def test_hour_of_day_uses_given_time_zone(table):
    df = table("ms bigint", [1513720872284])
    hours = df.select(dates.hour_of_day("ms"), dates.hour_of_day("ms", "Asia/Kolkata"))
    assert collect_rows(hours) == [(22, 3)]


def test_time_parts_use_iso_week_and_calendar_year(table):
    df = table(
        "t timestamp_ntz", [datetime(2024, 12, 30, 5)], [datetime(2024, 12, 29, 23)]
    )
    assert collect_rows(df.select(*dates.time_parts("t").values())) == [
        (5, 30, 1, 12, 2024, 1),
        (23, 29, 52, 12, 2024, 0),
    ]


def test_calendar_features_for_full_leap_year(table):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    expected = [
        (
            2024,
            n,
            d.month,
            f"{d:%B}",
            seasons[d.month - 1],
            "Yes" if d.weekday() > 4 else "No",
        )
        for n, d in enumerate(days, start=1)
    ]
    df = table("d date", *([day] for day in days), [None])
    assert collect_rows(df.select(*dates.calendar_features("d").values())) == [
        *expected,
        (None,) * 6,
    ]


def test_parse_date_accepts_only_strict_iso_dates(table):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 10:00",
        "2024-02-29\n",
        "",
        None,
    ]
    parsed = table("t string", *([text] for text in texts)).select(
        dates.parse_date("t")
    )
    assert [row[0] for row in collect_rows(parsed)] == [date(2024, 2, 29)] + [None] * 6


def test_extreme_epochs_preserve_hour_and_representable_timestamps(table):
    values = [1513720872284000, -(10**15), 2**63 - 1, -(2**63), -1]
    result_df = table("ms bigint", *zip(values)).select(
        dates.hour_of_day("ms"),
        dates.hour_of_day("ms", "+02:00"),
        dates.time_parts(dates.epoch_ms_to_timestamp("ms"))["year"],
    )
    years = [49937, -29719, None, None, 1969]
    hours = [value // 3_600_000 for value in values]
    assert collect_rows(result_df) == [
        (h % 24, (h + 2) % 24, year) for h, year in zip(hours, years)
    ]
