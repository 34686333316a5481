import gzip
import json
from pathlib import Path

import pytest

from tablecraft.plans import lakehouse
from tablecraft.plans.lakehouse import zone_path
from tablecraft.plans.sensors import CONSENT_COLUMN, CUSTOMER_SCHEMA
from tablecraft.sources.quarantine import get_quarantine_path
from tests.records import MISTYPED_OPT_OUT_RECORDS, make_registration
from tests.support import assert_rows_equal, get_physical_plan, write_lines

ZONE_ROW_COUNTS = {
    "customer_landing": 4,
    "accelerometer_landing": 5,
    "step_trainer_landing": 4,
    "customer_trusted": 2,
    "accelerometer_trusted": 3,
    "customer_curated": 1,
    "step_trainer_trusted": 2,
    "training_curated": 2,
}


@pytest.fixture
def lake(folder):
    """Create a lake of synthetic landing data with one deliberately truncated JSON line."""
    root = folder("lake")
    write_lines(
        f"{zone_path(root, 'customer_landing')}/2024/01/a.json",
        *[make_registration("active", 1, 1, "s1")] * 2,
        make_registration("idle", 1, 1, "s2"),
        make_registration("refused", 1, None, "s3"),
        '{"email": "cut sho',
    )
    readings = [
        ("active", 7),
        ("active", 7),
        ("active", None),
        ("ACTIVE", 7),
        ("refused", 7),
    ]
    write_lines(
        f"{zone_path(root, 'accelerometer_landing')}/a.json",
        *({"user_email": email, "time_stamp": ts, "x": 0.5} for email, ts in readings),
    )
    device_readings = [("s1", 7), ("s1", 8), ("s2", 7), ("s3", 7)]
    write_lines(
        f"{zone_path(root, 'step_trainer_landing')}/a.json",
        *(
            {"serial_number": serial, "sensor_reading_time": ts}
            for serial, ts in device_readings
        ),
    )
    return root


def test_rerun_after_interruption_is_idempotent(spark, lake, name):
    assert dict(lakehouse.run_lakehouse(spark, lake, name).collect()) == ZONE_ROW_COUNTS
    write_lines(
        f"{zone_path(lake, 'accelerometer_trusted')}/part-left-over.json", {"x": 1}
    )
    assert dict(lakehouse.run_lakehouse(spark, lake, name).collect()) == ZONE_ROW_COUNTS
    training = spark.sql(
        f"SELECT user_email, serial_number, x FROM {name}.training_curated"
    )
    assert_rows_equal(training, [("active", "s1", 0.5)] * 2)


@pytest.mark.parametrize(
    ("options", "pattern", "unpack"),
    [
        ({}, "part*.json.gz", gzip.decompress),
        ({"compress": False}, "part*.json", bytes),
    ],
)
def test_zones_are_gzipped_unless_compression_is_disabled(
    spark, lake, name, options, pattern, unpack
):
    assert (
        dict(lakehouse.run_lakehouse(spark, lake, name, **options).collect())
        == ZONE_ROW_COUNTS
    )
    for zone in ZONE_ROW_COUNTS.keys() - lakehouse.LANDING_ZONES:
        files = Path(zone_path(lake, zone)).glob(pattern)
        lines = [
            line for file in files for line in unpack(file.read_bytes()).splitlines()
        ]
        assert [type(json.loads(line)) for line in lines] == [dict] * ZONE_ROW_COUNTS[
            zone
        ]


def test_small_zones_are_not_auto_broadcast(spark, lake, name, monkeypatch):
    plans = []
    original_write = lakehouse.write_json_lines

    def capture_plan_and_write(df, path, **options):
        plans.append(get_physical_plan(df))
        return original_write(df, path, **options)

    monkeypatch.setattr(lakehouse, "write_json_lines", capture_plan_and_write)
    lakehouse.run_lakehouse(spark, lake, name)
    assert ["Broadcast" in plan for plan in plans] == [False] * 5


def test_landing_zones_support_source_field_mapping(spark, folder, name):
    mapping = {
        "user_email": "user",
        "serial_number": "serialNumber",
        CONSENT_COLUMN: "optIn",
    }
    records = {
        "customer_landing": {"email": "a", "serialNumber": "s", "optIn": 1},
        "accelerometer_landing": {"user": "a", "time_stamp": 7},
        "step_trainer_landing": {"serialNumber": "s", "sensor_reading_time": 7},
    }
    for zone, record in records.items():
        write_lines(f"{zone_path(folder(), zone)}/a.json", record)
    lakehouse.run_lakehouse(spark, folder(), name, mapping)
    training = spark.table(f"{name}.training_curated")
    assert_rows_equal(training.select("user_email", "serial_number"), [("a", "s")])
    assert spark.table(f"{name}.accelerometer_landing").first().user == "a"


@pytest.mark.parametrize(
    "output", ["landing", "landing/customer/", "landing/customer/trusted"]
)
def test_rejects_output_path_overlapping_input(spark, lake, output):
    with pytest.raises(ValueError, match="overlaps"):
        lakehouse.run_customer_trusted(
            spark, f"file:{lake}/landing/customer", f"{lake}/{output}"
        )


def test_append_preserves_existing_rows(spark, lake, folder):
    def append():
        source = zone_path(lake, "customer_landing")
        return lakehouse.run_consent_append(
            spark, source, folder("out"), partition_by=["serial_number"]
        )

    assert append().count() == 4
    assert_rows_equal(
        append().groupBy("serial_number").count(), [("s1", 4), ("s2", 2), ("s3", 2)]
    )


def test_published_readings_are_partitioned_by_utc_month(table, folder, name):
    april_start_ms = 1_711_929_600_000
    batch = table("time_stamp bigint", [april_start_ms - 1], [april_start_ms], [None])
    published = lakehouse.publish_readings(batch, name, folder("t"))
    assert_rows_equal(
        published.select("reading_month"), [("2024-03",), ("2024-04",), (None,)]
    )


def test_publish_evolves_schema_with_new_columns(spark, folder, name):
    write_lines(folder("first", "a.json"), {"time_stamp": 0, "x": 0.5})
    write_lines(folder("second", "a.json"), {"time_stamp": 1, "z": 1.5})
    for batch in ("first", "second"):
        published = lakehouse.run_publish_readings(
            spark, folder(batch), name, folder("t")
        )
    assert_rows_equal(published.select("x", "z"), [(0.5, None), (None, 1.5)])


def test_lake_paths_are_queryable_by_table_name(spark, table, lake, folder, name):
    table(CUSTOMER_SCHEMA, make_registration("active", 1, 1)).write.parquet(
        folder("customers")
    )
    paths = (folder("customers"), zone_path(lake, "accelerometer_landing"))
    tables = (f"{name}_customers", f"{name}_readings")
    assert lakehouse.run_lake_sql(spark, *paths, None, *tables).count() == 3
    custom_sql = f"SELECT count(DISTINCT user_email) FROM {name}_readings"
    assert_rows_equal(
        lakehouse.run_lake_sql(spark, *paths, custom_sql, *tables), [(3,)]
    )


def read_quarantined_lines(spark, landing_path):
    lines = spark.read.json(
        get_quarantine_path(landing_path), "file string, line string"
    )
    return lines.selectExpr("substring_index(file, '/', -1)", "line")


def test_quarantine_accounts_for_every_line_and_is_idempotent(spark, lake):
    # Synthetic bad input: a type mismatch, a blank line and two JSON objects on one line.
    landing_path = zone_path(lake, "accelerometer_landing")
    write_lines(f"{landing_path}/b.json", {"x": "fast", "y": "1"}, "", "{}{}")
    expected = [
        *(("customer_landing", 4, 21, 1), ("accelerometer_landing", 6, 15, 1)),
        *(("step_trainer_landing", 4, 4, 0), ("customer_trusted", 2, 10, 0)),
    ]
    for _ in range(2):
        assert_rows_equal(lakehouse.run_quarantine(spark, lake), expected)
    assert_rows_equal(read_quarantined_lines(spark, landing_path), [("b.json", "{}{}")])


def test_type_mismatch_does_not_turn_opt_out_into_consent(spark, folder):
    write_lines(folder("in", "a.json"), *MISTYPED_OPT_OUT_RECORDS)
    trusted = lakehouse.run_customer_trusted(spark, folder("in"), folder("out"))
    assert_rows_equal(trusted.select("email"), [("willing",)])
    assert_rows_equal(
        read_quarantined_lines(spark, folder("in")),
        [("a.json", MISTYPED_OPT_OUT_RECORDS[-1])],
    )


def test_malformed_lines_are_quarantined_without_trusted_customers(spark, folder):
    write_lines(folder("in", "a.json"), {"user_email": "a"}, "{")
    write_lines(folder("customers", "a.json"))
    paths = map(folder, ("in", "customers", "out"))
    assert_rows_equal(lakehouse.run_accelerometer_trusted(spark, *paths), [])
    assert_rows_equal(read_quarantined_lines(spark, folder("in")), [("a.json", "{")])


def test_publish_preserves_floats_after_integers_and_rejects_lossy_casts(
    spark, folder, name
):
    def publish(batch, **fields):
        write_lines(folder(batch, "a.json"), {"time_stamp": 0, **fields})
        return lakehouse.run_publish_readings(spark, folder(batch), name, folder("t"))

    publish("first", x=1, tilt=1, serial=2**60 + 1)
    publish("second", x=0.75, tilt=0.75, serial=2)
    with pytest.raises(ValueError, match="cannot hold.*serial.*tilt"):
        publish("third", tilt="steep", serial=0.5, new=1)
    stored = spark.table(name).drop("time_stamp", "reading_month")
    assert stored.columns == ["x", "serial", "tilt"]
    assert_rows_equal(stored, [(1.0, 2**60 + 1, 1.0), (0.75, 2, 0.75)])
