"""Incrementally update the sensor lake's trusted zones from new landing files.

As in the batch jobs, ``landed_as`` maps columns to their field names in the landing files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.merging import MergedTable
from tablecraft.plans import sensors
from tablecraft.plans.sensors import CUSTOMER_SCHEMA, READING_SCHEMA
from tablecraft.sources.folders import glob, join_path
from tablecraft.sources.json_files import FieldNames, read_json_lines
from tablecraft.sources.snapshots import SnapshotTable
from tablecraft.sources.tables import overwrite_partitions, create_small_dataframe
from tablecraft.streaming.ingest import append_exactly_once, arrivals, for_each_batch


def ingest_consenting(
    spark: SparkSession,
    registrations: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    landed_as: FieldNames = None,
) -> DataFrame:
    """Append new registrations with research consent to a JSON Lines directory."""
    source = arrivals(
        spark, registrations, CUSTOMER_SCHEMA, checkpoint, files_per_batch, landed_as
    )
    with source as stream:
        return append_exactly_once(
            sensors.filter_consent(stream), output, checkpoint, "json"
        )


def ingest_trusted_readings(
    spark: SparkSession,
    readings: str,
    customers: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    landed_as: FieldNames = None,
) -> DataFrame:
    """Append new phone readings from trusted customers to the trusted zone.

    A reading is checked once, against the customers who are trusted when its file is processed.
    """
    trusted_customers = read_json_lines(spark, customers, CUSTOMER_SCHEMA, strict=True)
    source = arrivals(
        spark, readings, READING_SCHEMA, checkpoint, files_per_batch, landed_as
    )
    with source as stream:
        return append_exactly_once(
            sensors.trusted_readings(stream, trusted_customers),
            output,
            checkpoint,
            "json",
        )


def merge_trusted_customers(
    spark: SparkSession,
    registrations: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    landed_as: FieldNames = None,
) -> DataFrame:
    """Upsert and delete trusted customers as registration files arrive.

    A late file can contain an earlier registration, and later consent must not override a refusal,
    so the earliest registration per email is stored under ``checkpoint``, outside the trusted zone.
    The zone is partitioned by the batch each registration arrived in. A batch writes its own
    partition and rewrites those containing superseded records. The merge is idempotent.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = join_path(checkpoint, "first_registrations")
        schema = f"{CUSTOMER_SCHEMA}, batch int"
        state_table = MergedTable(
            SnapshotTable(batch_df.sparkSession, path, schema),
            ["email"],
            ["registration_date"],
        )
        upserts_df, superseded_df = state_table.contest(
            batch_df.withColumn("batch", F.lit(batch_id))
        )
        if upserts_df.isEmpty():
            return
        affected_batches = (
            sensors.filter_consent(superseded_df).select("batch").distinct()
        )
        affected_batch_ids = [row.batch for row in affected_batches.collect()]
        unchanged_df = (
            state_table.read()
            .filter(F.col("batch").isin(affected_batch_ids))
            .subtract(superseded_df)
        )
        trusted_customers = sensors.filter_consent(unchanged_df.unionByName(upserts_df))
        # Write the trusted zone first: once the state is updated, replaying the batch is a no-op.
        overwrite_partitions(
            trusted_customers, output, "batch", [batch_id, *affected_batch_ids], "json"
        )
        state_table.add(upserts_df)

    source = arrivals(
        spark, registrations, CUSTOMER_SCHEMA, checkpoint, files_per_batch, landed_as
    )
    with source as stream:
        for_each_batch(stream, merge_batch, join_path(checkpoint, "progress"))
    if not glob(spark, output):
        return create_small_dataframe(spark, [], CUSTOMER_SCHEMA)
    return read_json_lines(spark, output, CUSTOMER_SCHEMA, strict=True)
