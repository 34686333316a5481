import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecraft.operators.periods import (
    BLOCK_MS,
    event_phase,
    events_per_period,
    mean_events_between,
)
from tests.support import assert_rows_equal

SCHEMA = "who string, t bigint, item int, page string"


def home():
    return F.col("page") == "home"


def play():
    return F.col("page") == "play"


def nulls_first_key(*values):
    return [(value is not None, value or 0) for value in values]


@pytest.fixture(scope="module")
def events():
    """Generate events with tied timestamps at and near block boundaries and nulls in every column.

    Three of the eight keys are skewed, so both the skewed and regular code paths are exercised.
    """
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            block * BLOCK_MS + offset
            for block in (-1, 0, 1, 5)
            for offset in (-1, 0, 1)
        ),
    ]
    choices = (timestamps, [None, 0, 1], ["home", "play", "play", "other", None])
    keys = ["a", "", None] * 100 + list("vwxyz") * 20
    return [(user, *map(rng.choice, choices)) for user in keys]


def test_marker_event_is_assigned_to_preceding_phase(table):
    df = table(SCHEMA, ("a", 1, 0, "play"), ("a", 2, 0, "home"), ("a", 3, 0, "play"))
    assert_rows_equal(
        event_phase(df, "who", "t", home()).select("t", "phase"),
        [(1, 1), (2, 1), (3, 0)],
    )


def test_event_phase_matches_brute_force(table, events):
    def compute_phase(user, timestamp):
        remaining_events = (
            e
            for e in events
            if e[0] == user and nulls_first_key(e[1]) >= nulls_first_key(timestamp)
        )
        return sum(event[3] == "home" for event in remaining_events)

    expected = [(*event, compute_phase(*event[:2])) for event in events]
    assert_rows_equal(event_phase(table(SCHEMA, *events), "who", "t", home()), expected)


def test_events_per_period_matches_reverse_scan_per_key(table, events):
    home_visits, expected = Counter(), Counter()
    events_desc = sorted(
        events, key=lambda e: (nulls_first_key(*e[1:3]), e[3] == "home"), reverse=True
    )
    for user, _, _, page in events_desc:
        home_visits[user] += page == "home"
        if page == "play":
            expected[user, home_visits[user]] += 1
    periods = events_per_period(
        table(SCHEMA, *events), "who", "t", home(), play(), ["item"]
    )
    assert_rows_equal(periods, [(*period, plays) for period, plays in expected.items()])


def test_mean_excludes_empty_periods(table):
    pages = ["play", "play", "home", "home", "play"]
    df = table(
        SCHEMA, *(("a", timestamp, 0, page) for timestamp, page in enumerate(pages))
    )
    assert_rows_equal(
        mean_events_between(df, "who", "t", home(), play()), [(2, 3, 1.5)]
    )
    assert_rows_equal(
        mean_events_between(df.filter(home()), "who", "t", home(), play()),
        [(0, 0, None)],
    )
