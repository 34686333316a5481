"""Sensor lakehouse: five jobs that load consented data from landing into trusted and curated zones.

Jobs exchange data only through JSON Lines directories. Each overwrites its entire output, so an
interrupted job or pipeline run is safe to rerun. The five jobs write gzip files unless ``compress``
is disabled, and read both compressed and uncompressed files.

``landed_as`` maps column names to source field names where they differ, for example
``{"time_stamp": "timeStamp"}``. Trusted and curated zones always use the column names.

A landing record with a type mismatch is kept, with that field set to null. Each job writes the
malformed lines from its landing directory to ``quarantine``, which defaults to the landing path
with a ``_quarantine`` suffix.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quoted
from tablecraft.functions.dates import epoch_ms_to_timestamp
from tablecraft.operators.joins import union_all, union_tagged
from tablecraft.operators.profile import row_counts
from tablecraft.plans import sensors
from tablecraft.plans.sensors import (
    CUSTOMER_SCHEMA,
    DEVICE_SCHEMA,
    READING_SCHEMA,
    ConsentRule,
)
from tablecraft.session import run_concurrently
from tablecraft.sources.catalog import (
    create_database,
    external_table,
    register_landing_table,
    publish_table,
)
from tablecraft.sources.folders import require_no_overlap, join_path
from tablecraft.sources.json_files import (
    FieldNames,
    to_source_schema,
    read_json_lines,
    write_json_lines,
)
from tablecraft.sources.quarantine import (
    QUARANTINE_SCHEMA,
    get_quarantine_path,
    load_with_quarantine,
)
from tablecraft.sources.tables import as_struct


class Zone(NamedTuple):
    """A zone's directory, relative to the lake root, and its schema."""

    folder: str
    schema: str


ZONES = {
    "customer_landing": Zone("landing/customer", CUSTOMER_SCHEMA),
    "accelerometer_landing": Zone("landing/accelerometer", READING_SCHEMA),
    "step_trainer_landing": Zone("landing/step_trainer", DEVICE_SCHEMA),
    "customer_trusted": Zone("trusted/customer", CUSTOMER_SCHEMA),
    "accelerometer_trusted": Zone("trusted/accelerometer", READING_SCHEMA),
    "customer_curated": Zone("curated/customer", CUSTOMER_SCHEMA),
    "step_trainer_trusted": Zone("trusted/step_trainer", DEVICE_SCHEMA),
    "training_curated": Zone("curated/training", f"{DEVICE_SCHEMA}, {READING_SCHEMA}"),
}
LANDING_ZONES = [name for name in ZONES if name.endswith("_landing")]


def zone_path(root: str, zone: str) -> str:
    """Return the path of a zone under the lake's ``root``."""
    return join_path(root, ZONES[zone].folder)


def _read_zone(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a zone with a sort-merge join hint.

    Spark estimates table size from the compressed file size, so without the hint it would broadcast
    zones that are far too large.
    """
    return read_json_lines(spark, path, schema, strict=True).hint("merge")


def run_customer_trusted(
    spark: SparkSession,
    registrations: str,
    output: str,
    landed_as: FieldNames = None,
    quarantine: str | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write the earliest registration per email, if that registration has research consent."""
    require_no_overlap(spark, output, registrations)

    def write_trusted(landing_df: DataFrame) -> DataFrame:
        return write_json_lines(
            sensors.trusted_customers(landing_df), output, compress=compress
        )

    return load_with_quarantine(
        spark, registrations, CUSTOMER_SCHEMA, write_trusted, landed_as, quarantine
    )


def run_accelerometer_trusted(
    spark: SparkSession,
    readings: str,
    customers: str,
    output: str,
    landed_as: FieldNames = None,
    quarantine: str | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write the landing accelerometer readings that belong to trusted customers."""
    require_no_overlap(spark, output, readings, customers)
    customers_df = _read_zone(spark, customers, CUSTOMER_SCHEMA)

    def write_trusted(landing_df: DataFrame) -> DataFrame:
        trusted_df = sensors.trusted_readings(landing_df, customers_df)
        return write_json_lines(trusted_df, output, compress=compress)

    return load_with_quarantine(
        spark, readings, READING_SCHEMA, write_trusted, landed_as, quarantine
    )


def run_customer_curated(
    spark: SparkSession,
    customers: str,
    readings: str,
    output: str,
    compress: bool = True,
) -> DataFrame:
    """Write the trusted customers who have at least one trusted accelerometer reading."""
    require_no_overlap(spark, output, customers, readings)
    customers_df = _read_zone(spark, customers, CUSTOMER_SCHEMA)
    readings_df = _read_zone(spark, readings, READING_SCHEMA)
    curated_df = sensors.curated_customers(customers_df, readings_df)
    return write_json_lines(curated_df, output, compress=compress)


def run_step_trainer_trusted(
    spark: SparkSession,
    device_rows: str,
    customers: str,
    output: str,
    landed_as: FieldNames = None,
    quarantine: str | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write the landing step-trainer records that come from curated customers' devices."""
    require_no_overlap(spark, output, device_rows, customers)
    customers_df = _read_zone(spark, customers, CUSTOMER_SCHEMA)

    def write_trusted(landing_df: DataFrame) -> DataFrame:
        trusted_df = sensors.trusted_device_rows(landing_df, customers_df)
        return write_json_lines(trusted_df, output, compress=compress)

    return load_with_quarantine(
        spark, device_rows, DEVICE_SCHEMA, write_trusted, landed_as, quarantine
    )


def run_training_curated(
    spark: SparkSession,
    device_rows: str,
    readings: str,
    output: str,
    compress: bool = True,
) -> DataFrame:
    """Join trusted step-trainer and accelerometer records on timestamp and write the result."""
    require_no_overlap(spark, output, device_rows, readings)
    device_df = _read_zone(spark, device_rows, DEVICE_SCHEMA)
    readings_df = _read_zone(spark, readings, READING_SCHEMA)
    return write_json_lines(
        sensors.build_training_pairs(device_df, readings_df), output, compress=compress
    )


def run_lakehouse(
    spark: SparkSession,
    root: str,
    database: str = "sensor_lake",
    landed_as: FieldNames = None,
    compress: bool = True,
) -> DataFrame:
    """Run the five zone jobs under ``root`` and register each zone as a catalog table.

    Returns a DataFrame of ``zone`` and ``row_count``. The counts are evaluated lazily.
    """
    paths = {name: zone_path(root, name) for name in ZONES}
    trusted_path = paths["customer_trusted"]
    curated_path = paths["customer_curated"]
    readings_path = paths["accelerometer_trusted"]
    device_path = paths["step_trainer_trusted"]
    options = {"landed_as": landed_as, "compress": compress}
    run_customer_trusted(spark, paths["customer_landing"], trusted_path, **options)
    run_accelerometer_trusted(
        spark, paths["accelerometer_landing"], trusted_path, readings_path, **options
    )
    run_customer_curated(spark, trusted_path, readings_path, curated_path, compress)
    run_step_trainer_trusted(
        spark, paths["step_trainer_landing"], curated_path, device_path, **options
    )
    run_training_curated(
        spark, device_path, readings_path, paths["training_curated"], compress
    )

    create_database(spark, database, root)
    for name, zone in ZONES.items():
        if name in LANDING_ZONES:
            register_landing_table(
                spark,
                f"{database}.{name}",
                to_source_schema(zone.schema, landed_as),
                paths[name],
            )
        else:
            external_table(
                spark, f"{database}.{name}", zone.schema, paths[name], "json"
            )
    return row_counts(
        {name: spark.table(f"{database}.{name}") for name in ZONES}, "zone"
    )


def run_consent_append(
    spark: SparkSession,
    registrations: str,
    output: str,
    rule: ConsentRule = "not_zero",
    partition_by: Sequence[str] = (),
    landed_as: FieldNames = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Append the landing registrations that satisfy a consent rule to ``output``.

    Not idempotent: a rerun appends the same rows again. Use ``streaming.sensors.ingest_consenting``
    to process each file only once.
    """
    require_no_overlap(spark, output, registrations)

    def append_consented(landing_df: DataFrame) -> DataFrame:
        consented_df = sensors.filter_consent(landing_df, rule)
        return write_json_lines(
            consented_df, output, append=True, partition_by=partition_by
        )

    return load_with_quarantine(
        spark, registrations, CUSTOMER_SCHEMA, append_consented, landed_as, quarantine
    )


def publish_readings(delivery: DataFrame, table: str, path: str) -> DataFrame:
    """Append accelerometer readings to a table partitioned by UTC month, with schema evolution."""
    date_str = epoch_ms_to_timestamp("time_stamp").cast("date").cast("string")
    readings_df = delivery.withColumn(
        "reading_month", F.left(date_str, F.length(date_str) - len("-dd"))
    )
    return publish_table(readings_df, table, path, ["reading_month"])


def _read_json_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON batch, using declared types for known columns and inferred types for the rest.

    JSON doesn't distinguish 1 from 1.0, so unknown integer columns are read as doubles if lossless.
    """
    inferred_df = read_json_lines(spark, path, strict=True)
    declared_types = {
        field.name: field.dataType.simpleString() for field in as_struct(READING_SCHEMA)
    }
    types = {
        name: declared_types.get(name, dtype) for name, dtype in inferred_df.dtypes
    } | {"time_stamp": "bigint"}
    if integer_cols := [
        name
        for name, dtype in types.items()
        if dtype == "bigint" and name not in declared_types
    ]:
        range_check_df = inferred_df.agg(
            *(F.every(column(name).between(-(2**53), 2**53)) for name in integer_cols)
        )
        types |= {
            name: "double"
            for name, is_lossless in zip(integer_cols, range_check_df.first())
            if is_lossless
        }
    schema = ", ".join(
        f"{quoted(name)} {types[name]}"
        for name in declared_types | types
        if name in types
    )
    return read_json_lines(spark, path, schema, strict=True)


def run_publish_readings(
    spark: SparkSession, delivery: str, table: str, path: str, file_format: str = "json"
) -> DataFrame:
    """Append a directory of accelerometer readings to a catalog table, with schema evolution.

    Values are never altered: if the batch is malformed or incompatible with the table's types,
    nothing is appended.
    """
    require_no_overlap(spark, path, delivery)
    if file_format == "json":
        batch_df = _read_json_batch(spark, delivery)
    else:
        batch_df = spark.read.load(
            delivery, file_format, recursiveFileLookup=True, mergeSchema=True
        )
    return publish_readings(batch_df, table, path)


def run_lake_sql(
    spark: SparkSession,
    customers: str,
    readings: str,
    sql: str | None = None,
    customer_table: str = "customer_trusted",
    reading_table: str = "accelerometer_landing",
) -> DataFrame:
    """Run a SQL query over trusted customers (Parquet) and landing readings (JSON Lines).

    Both directories are registered as tables first. If ``sql`` is omitted, the default query joins
    customers to their readings on email.
    """
    external_table(spark, customer_table, CUSTOMER_SCHEMA, customers)
    register_landing_table(spark, reading_table, READING_SCHEMA, readings)
    default_query = (
        f"SELECT * FROM {customer_table} JOIN {reading_table} ON email = user_email"
    )
    return spark.sql(sql or default_query)


def _summarize_zone(
    zone_df: DataFrame, quarantine_df: DataFrame | None = None
) -> DataFrame:
    """Return one row with a zone's ``stored_rows``, ``null_values`` and ``quarantined_lines``."""
    null_count = sum(column(name).isNull().cast("int") for name in zone_df.columns)
    dfs = [zone_df.select(null_count.alias("nulls"))] + (
        [] if quarantine_df is None else [quarantine_df]
    )
    return union_all(dfs).agg(
        F.count("nulls").alias("stored_rows"),
        F.zeroifnull(F.sum("nulls")).alias("null_values"),
        F.count_if(F.isnull("nulls")).alias("quarantined_lines"),
    )


def run_quarantine(
    spark: SparkSession, root: str, landed_as: FieldNames = None
) -> DataFrame:
    """Validate the landing zones, build the trusted customer zone and report record counts.

    For each landing zone, valid records overwrite ``screened/<zone>``, and malformed lines, tagged
    with their source file, overwrite its quarantine directory. Returns each zone's counts of stored
    rows, null values and quarantined lines.
    """

    def validate_zone(name: str) -> tuple[DataFrame, DataFrame]:
        landing_path = zone_path(root, name)
        write_valid = partial(write_json_lines, path=join_path(root, "screened", name))
        valid_df = load_with_quarantine(
            spark, landing_path, ZONES[name].schema, write_valid, landed_as
        )
        quarantine_df = read_json_lines(
            spark, get_quarantine_path(landing_path), QUARANTINE_SCHEMA, strict=True
        )
        return valid_df, quarantine_df

    results = run_concurrently(
        spark, [partial(validate_zone, name) for name in LANDING_ZONES]
    )
    dfs_by_zone = dict(zip(LANDING_ZONES, results))
    trusted_df = sensors.trusted_customers(dfs_by_zone["customer_landing"][0])
    dfs_by_zone["customer_trusted"] = (
        write_json_lines(trusted_df, zone_path(root, "customer_trusted")),
    )
    return union_tagged(
        {name: _summarize_zone(*dfs) for name, dfs in dfs_by_zone.items()}, "zone"
    )
