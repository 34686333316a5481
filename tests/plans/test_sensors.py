import random
import re

import pytest

from tablecraft.plans import sensors
from tablecraft.plans.sensors import (
    CONSENT_COLUMN,
    CUSTOMER_SCHEMA,
    DEVICE_SCHEMA,
    READING_SCHEMA,
)
from tablecraft.session import session_settings
from tests.records import make_registration
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        ("not_null", [0, 5]),
        ("not_zero", [None, 5]),
        (lambda row: bool(row[CONSENT_COLUMN]), [5]),
    ],
)
def test_consent_rules(table, rule, kept):
    customers = table(
        CUSTOMER_SCHEMA,
        *(make_registration("a", 1, consent) for consent in (None, 0, 5)),
    )
    assert_rows_equal(
        sensors.filter_consent(customers, rule).select(CONSENT_COLUMN),
        [(c,) for c in kept],
    )


def test_rejects_unknown_consent_rule(table):
    with pytest.raises(ValueError, match="consent rule"):
        sensors.filter_consent(table(CUSTOMER_SCHEMA), "anyone")


def test_earliest_registration_determines_consent(table):
    registrations = table(
        CUSTOMER_SCHEMA,
        *(
            make_registration("late consent", 1),
            make_registration("late consent", 2, consent=2),
        ),
        *(
            make_registration("late refusal", 1, consent=0),
            make_registration("late refusal", 2),
        ),
        *(
            make_registration("undated", None),
            make_registration("undated", 1, consent=1),
        ),
        *(
            make_registration("tied", 1, serial="b"),
            make_registration("tied", 1, consent=1, serial="a"),
        ),
        *(make_registration(None, 1, consent=1), make_registration(None, 2, consent=2)),
    )
    trusted = sensors.trusted_customers(registrations).select("email", CONSENT_COLUMN)
    assert_rows_equal(trusted, [("late refusal", 0), ("tied", 1), (None, 1)])


def test_timestamp_join_matches_across_customers_but_same_person_join_does_not(table):
    trusted = table(
        CUSTOMER_SCHEMA,
        make_registration("a", 1, 1, "s1"),
        make_registration("b", 1, 1, "s2"),
    )
    readings = table(
        READING_SCHEMA,
        *({"user_email": e, "time_stamp": t} for e in "ab" for t in (7, None)),
    )
    devices = table(
        DEVICE_SCHEMA, (7, "s1", 0), (7, "s2", 0), (8, "s1", 0), (None, "s1", 0)
    )
    assert sensors.build_training_pairs(devices, readings).count() == 4
    pairs = sensors.build_same_person_pairs(devices, readings, trusted)
    assert_rows_equal(
        pairs.select("user_email", "serial_number"), [("a", "s1"), ("b", "s2")]
    )


def test_joined_reading_count_matches_brute_force_join(table):
    """Cover both join paths with one device with many owners and one email with many devices."""
    rng = random.Random(11)
    emails = [*(f"e{n}" for n in range(30)), None]
    serials = [*(f"s{n}" for n in range(30)), None]
    registrations = [(email, "s0") for email in emails] + [
        ("e0", serial) for serial in serials
    ] * 2
    phone_rows = [(rng.choice(emails), rng.choice([1, 2, None])) for _ in range(200)]
    device_rows = [
        (rng.choice([1, 2, None]), rng.choice(serials), 0) for _ in range(200)
    ]
    expected = sum(
        None not in (email, serial, ts)
        and (user_email, device_ts, device_serial) == (email, ts, serial)
        for email, serial in registrations
        for user_email, ts in phone_rows
        for device_ts, device_serial, _ in device_rows
    )
    counts = sensors.count_joined_readings(
        table(
            CUSTOMER_SCHEMA,
            *(make_registration(e, 1, 1, s) for e, s in registrations),
            make_registration("no", 1),
        ),
        table(
            READING_SCHEMA, *({"user_email": e, "time_stamp": t} for e, t in phone_rows)
        ),
        table(DEVICE_SCHEMA, *device_rows),
    )
    assert expected > 0
    assert_rows_equal(counts, [(expected, 31)])


@pytest.mark.parametrize(("sharers", "copies"), [(2, 2), (20, 2), (2, 20)])
def test_customer_readings_match_brute_force_join(table, sharers, copies):
    """Cover low and high fan-out with synthetic data: s0 is shared and s1 has duplicate rows."""
    registrations = [(f"e{n}", "s0") for n in range(sharers)]
    registrations += [("a", "s1"), ("b", "s2"), ("c", None), (None, "s2")]
    emails = ["e0", "e1", "a", "b", "c", "unknown", None]
    phone_rows = [
        (e, t, x, None, 1.0)
        for e in emails
        for t in (1, 2, None)
        for x in (0.5, 0.5, None)
    ]
    serials = ["s0", "s2", "s3", None, *["s1"] * copies]
    device_rows = [
        (t, s, d) for s in serials for t in (1, 3, None) for d in (7, 7, None)
    ]
    expected = {
        (
            email,
            None,
            None,
            None,
            serial,
            1,
            None,
            None,
            None,
            ts,
            *measurements,
            distance,
        )
        for email, serial in registrations
        for user_email, ts, *measurements in phone_rows
        for device_ts, device_serial, distance in device_rows
        if None not in (email, serial, ts)
        and (user_email, device_ts, device_serial) == (email, ts, serial)
    }
    first_registrations = (
        make_registration(email, 1, None, serial) for email, serial in registrations
    )
    joined = sensors.join_customer_readings(
        table(
            CUSTOMER_SCHEMA, *first_registrations, make_registration("b", 2, 2, "s3")
        ),
        table(READING_SCHEMA, *phone_rows),
        table(DEVICE_SCHEMA, *device_rows),
    )
    assert len(expected) == 16
    assert_rows_equal(joined, list(expected))


def test_join_shuffles_readings_without_serial_number_or_customer_details(spark, table):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = sensors.join_customer_readings(
            table(CUSTOMER_SCHEMA, make_registration("a", 1, 1, "s")).repartition(2),
            table(READING_SCHEMA, ("a", 7, 0.5, 0.5, 0.5)).repartition(2),
            table(DEVICE_SCHEMA, (7, "s", 1)).repartition(2),
        )
        plan = get_physical_plan(joined, "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*?: (.*)\nArguments: hash", plan)
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    reading_columns = {"user_email", "time_stamp", "x", "y", "z"}
    extra_columns = [
        columns - reading_columns for columns in shuffled_columns if "x" in columns
    ]
    assert extra_columns == [set(), {"distance_from_object"}]


def test_empty_inputs_return_zero_counts(table):
    empty_dfs = map(table, (CUSTOMER_SCHEMA, READING_SCHEMA, DEVICE_SCHEMA))
    assert_rows_equal(sensors.count_joined_readings(*empty_dfs), [(0, 0)])
