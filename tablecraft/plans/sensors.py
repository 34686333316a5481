"""Consent filters and joins for registrations, phone readings and step-trainer records.

Emails and serial numbers are matched exactly, and null keys never match. Duplicate readings are
kept unless a function documents otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablecraft.functions.custom import apply_rows
from tablecraft.operators.joins import join_exists, join_missing, join_on, union_all
from tablecraft.operators.ordering import first_per_key
from tablecraft.operators.profile import value_counts
from tablecraft.operators.skew import salted_join
from tablecraft.sources.scratch import cut_lineage
from tablecraft.sources.tables import broadcast_if_small, estimate_size_bytes

# All times are epoch milliseconds.
CUSTOMER_SCHEMA = """
    email string, customer_name string, phone string, birth_day string, serial_number string,
    registration_date bigint, last_update_date bigint,
    share_with_research_as_of_date bigint, share_with_public_as_of_date bigint
"""
READING_SCHEMA = "user_email string, time_stamp bigint, x float, y float, z float"
DEVICE_SCHEMA = (
    "sensor_reading_time bigint, serial_number string, distance_from_object int"
)

CONSENT_COLUMN = "share_with_research_as_of_date"
CONSENT_RULES = {
    "not_null": f"{CONSENT_COLUMN} IS NOT NULL",
    "not_zero": f"{CONSENT_COLUMN} IS DISTINCT FROM 0",
}

ConsentRule = str | Column | Callable[[Row], bool]

_DEVICE_JOIN_KEYS = {"serial_number": "serial_number"}
_DEVICE_TIME_JOIN_KEYS = {"serial_number": "owned", "sensor_reading_time": "time_stamp"}

# Maximum owners per device before the join fan-out needs skew handling.
_OWNER_SKEW_THRESHOLD = 16
# Maximum rows per device and timestamp before the join fan-out needs skew handling.
_TIMESTAMP_SKEW_THRESHOLD = 16


def filter_consent(customers: DataFrame, rule: ConsentRule = "not_null") -> DataFrame:
    """Filter to rows with research consent.

    ``not_null`` requires a consent timestamp. ``not_zero`` is the legacy rule: it only rejects a
    timestamp of 0, so rows with missing consent pass. A custom rule can be a boolean column, such
    as one from :func:`apply_row_batches`, or a predicate called on each row.
    """
    if isinstance(rule, Column):
        return customers.filter(rule)
    if callable(rule):
        return customers.filter(apply_rows(rule, customers.columns, "boolean"))
    if rule not in CONSENT_RULES:
        raise ValueError(
            f"the consent rule must be one of {list(CONSENT_RULES)}, not {rule!r}"
        )
    return customers.filter(CONSENT_RULES[rule])


def first_registrations(registrations: DataFrame) -> DataFrame:
    """Return the earliest registration for each email."""
    return first_per_key(registrations, ["email"], ["registration_date"])


def trusted_customers(registrations: DataFrame) -> DataFrame:
    """Return customers whose earliest registration gives consent, ignoring later registrations."""
    return filter_consent(first_registrations(registrations))


def trusted_readings(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Filter phone readings to trusted customers without adding customer columns."""
    return join_exists(readings, trusted, {"user_email": "email"})


def curated_customers(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Return customers with at least one phone reading, rechecking their consent."""
    return join_exists(filter_consent(trusted), readings, {"email": "user_email"})


def trusted_device_rows(device_rows: DataFrame, curated: DataFrame) -> DataFrame:
    """Semi-join device rows to consenting owners, so shared devices don't produce duplicates."""
    return join_exists(
        device_rows, filter_consent(curated), {"serial_number": "serial_number"}
    )


def build_training_pairs(device_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Join device rows to phone readings on timestamp.

    Timestamp is the only join key, so rows from different users can match and the output grows
    quadratically with concurrent users. Salting spreads skewed timestamps across all tasks.
    :func:`build_same_person_pairs` limits the fan-out to one user's rows per timestamp.
    """
    return salted_join(device_rows, readings, {"sensor_reading_time": "time_stamp"})


def _with_serial_number(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Join readings to customers to add their device's serial number as ``owned``."""
    owners = customers.select("email", F.col("serial_number").alias("owned"))
    return join_on(readings, owners, {"user_email": "email"}).drop("email")


def build_same_person_pairs(
    device_rows: DataFrame, readings: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Join as in :func:`build_training_pairs`, but only match rows of the same trusted customer."""
    readings_with_serial = _with_serial_number(readings, trusted)
    return salted_join(device_rows, readings_with_serial, _DEVICE_TIME_JOIN_KEYS).drop(
        "owned"
    )


def join_customer_readings(
    registrations: DataFrame, readings: DataFrame, device_rows: DataFrame
) -> DataFrame:
    """Join each email's first registration to its distinct matching phone and device readings.

    Consent is not checked. Skewed devices use a more expensive join strategy that avoids fan-out
    from shared devices and duplicate rows. Both strategies produce the same result.
    """
    customers = first_registrations(registrations)
    skewed_keys = cut_lineage(_find_skewed_devices(customers, device_rows))
    if skewed_keys.isEmpty():
        return _join_by_email(customers, readings, device_rows)

    skewed_keys = broadcast_if_small(skewed_keys, estimate_size_bytes(skewed_keys))
    strategies = ((_join_by_email, join_missing), (_join_by_device, join_exists))
    results = []
    for join_fn, filter_fn in strategies:
        customer_subset, device_subset = (
            filter_fn(df, skewed_keys, _DEVICE_JOIN_KEYS)
            for df in (customers, device_rows)
        )
        results.append(join_fn(customer_subset, readings, device_subset))
    return union_all(results)


def _find_skewed_devices(customers: DataFrame, device_rows: DataFrame) -> DataFrame:
    """Return the ``serial_number`` of each device with many owners or many rows per timestamp."""

    def find_hot_keys(threshold: int, keys: DataFrame) -> DataFrame:
        key_counts = value_counts(keys.dropna(), keys.columns, "size")
        return key_counts.filter(F.col("size") > threshold).select("serial_number")

    skewed_by_owner = find_hot_keys(
        _OWNER_SKEW_THRESHOLD, customers.select("serial_number")
    )
    skewed_by_time = find_hot_keys(
        _TIMESTAMP_SKEW_THRESHOLD,
        device_rows.select("serial_number", "sensor_reading_time"),
    )
    return skewed_by_owner.union(skewed_by_time).distinct()


def _join_by_email(
    customers: DataFrame, readings: DataFrame, device_rows: DataFrame
) -> DataFrame:
    """Add owner emails to device rows first, so the large readings table is shuffled only once.

    Deduplication reuses the partitioning of the readings join. Customer details are joined last.
    """
    # Without the hints, Spark would broadcast a million rows because their files are small.
    customers = customers.hint("merge")
    device_events = device_rows.join(
        customers.select("email", "serial_number"), "serial_number"
    )
    device_events = device_events.selectExpr(
        "email AS user_email",
        "sensor_reading_time AS time_stamp",
        "distance_from_object",
    )
    pairs = readings.join(
        device_events.hint("merge"), ["user_email", "time_stamp"]
    ).distinct()
    reading_cols = readings.drop("user_email").columns
    enriched = join_on(pairs, customers, {"user_email": "email"})
    return enriched.select(*customers.columns, *reading_cols, "distance_from_object")


def _join_by_device(
    customers: DataFrame, readings: DataFrame, device_rows: DataFrame
) -> DataFrame:
    """Add device serial numbers to readings, then use a salted join to handle skewed timestamps.

    Readings with no matching device row are dropped first. Only the rest are deduplicated and
    enriched with customer details, so duplicates never cause fan-out.
    """
    join_keys = {
        phone_col: device_col
        for device_col, phone_col in _DEVICE_TIME_JOIN_KEYS.items()
    }
    matched_readings = join_exists(
        _with_serial_number(readings, customers), device_rows, join_keys
    )
    customer_details = customers.drop("serial_number")
    enriched = join_on(
        matched_readings.distinct(), customer_details, {"user_email": "email"}
    )
    pairs = salted_join(device_rows.distinct(), enriched, _DEVICE_TIME_JOIN_KEYS)
    reading_cols = readings.drop("user_email").columns
    return pairs.select(*customers.columns, *reading_cols, "distance_from_object")


def count_joined_readings(
    registrations: DataFrame, readings: DataFrame, device_rows: DataFrame
) -> DataFrame:
    """Return one row with a three-way join's ``connected_rows`` and overall ``distinct_emails``.

    The join matches consenting registrations to their phone readings and to their device's rows at
    the same timestamp. The row count includes duplicates, but the full join is never materialized.

    Email-device pairs are normally joined to the device rows, the smaller table. For a widely
    shared device that would duplicate its rows per owner, so its owners join to readings instead.
    """
    email_col, serial_col = "email", "serial_number"
    consenting = filter_consent(registrations).select(email_col, serial_col).dropna()
    ownership = value_counts(consenting, [email_col, serial_col], "registrations")
    phone_times = (
        readings.select("user_email", "time_stamp").toDF(email_col, "time").dropna()
    )
    device_times = (
        device_rows.select(serial_col, "sensor_reading_time")
        .toDF(serial_col, "time")
        .dropna()
    )

    partial_counts = [
        registrations.agg(F.count_distinct(email_col).alias("distinct_emails"))
    ]
    owner_counts = value_counts(ownership, [serial_col], "owners")
    if not owner_counts.filter(F.col("owners") > _OWNER_SKEW_THRESHOLD).isEmpty():
        device_counts = value_counts(ownership, [email_col], "devices")
        ownership = cut_lineage(
            ownership.join(owner_counts, serial_col).join(device_counts, email_col)
        )
        is_skewed = F.col("owners") > F.greatest(
            "devices", F.lit(_OWNER_SKEW_THRESHOLD)
        )
        partial_counts.append(
            _count_matches(
                ownership.filter(is_skewed).join(phone_times, email_col), device_times
            )
        )
        ownership = ownership.filter(~is_skewed)
    partial_counts.append(
        _count_matches(ownership.join(device_times, serial_col), phone_times)
    )

    count_cols = ("connected_rows", "distinct_emails")
    return union_all(partial_counts).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def _count_matches(registration_counts: DataFrame, event_keys: DataFrame) -> DataFrame:
    """Multiply the row count of each key in ``event_keys`` by its matching ``registrations``.

    A union and one aggregation replace the join, avoiding a sort and combining duplicates early.
    """
    combined = union_all(
        [
            registration_counts.select(*event_keys.columns, "registrations"),
            event_keys.withColumn("copies", F.lit(1)),
        ]
    )
    match_count = (F.sum("registrations") * F.sum("copies")).alias("connected_rows")
    return (
        combined.groupBy(*event_keys.columns).agg(match_count).select("connected_rows")
    )
