"""Incrementally update the music warehouse and hourly play counts from new log files.

As in the batch jobs, ``log_fields`` and ``song_fields`` map columns to source fields.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.quality import require_checks
from tablecraft.plans import star_schema
from tablecraft.plans.clickstream import LOG_SCHEMA, plays_by_calendar_hour
from tablecraft.plans.star_schema import (
    CATALOG_SCHEMA,
    PLAY_FIELDS,
    REQUIRED_COLUMNS,
    SONG_FIELDS,
    TABLE_SCHEMAS,
)
from tablecraft.plans.warehouse import (
    FACT_TABLE,
    current_listeners_table,
    build_null_key_checks,
    build_listener_updates,
    drop_incomplete_rows,
)
from tablecraft.session import run_concurrently
from tablecraft.sources.folders import glob, require_no_overlap, join_path
from tablecraft.sources.json_files import Fields
from tablecraft.sources.outputs import write_outputs
from tablecraft.sources.scratch import cached, generate_unique_name
from tablecraft.sources.snapshots import SnapshotTable
from tablecraft.sources.staging import RUN_DATE, read_records
from tablecraft.sources.tables import create_small_dataframe, write_parquet
from tablecraft.streaming.ingest import append_exactly_once, arrivals, for_each_batch

# The state store holds one row per hour and receives partial counts, not individual plays. Using
# the cluster's usual partition count would only multiply the state files written per batch.
_STATE_PARTITIONS = 2


def ingest_play_fact(
    spark: SparkSession,
    log: str,
    catalog: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    log_fields: Fields = None,
) -> DataFrame:
    """Join new plays to a Parquet song catalog and append them to a Parquet fact table."""
    songs = spark.read.schema(CATALOG_SCHEMA).parquet(catalog)
    source = arrivals(
        spark, log, LOG_SCHEMA, checkpoint, files_per_batch, log_fields, PLAY_FIELDS
    )
    with source as events:
        fact_df = star_schema.build_play_fact(events, songs).drop(RUN_DATE)
        return append_exactly_once(fact_df, output, checkpoint, "parquet")


def count_hourly_plays(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    log_fields: Fields = None,
) -> DataFrame:
    """Update a snapshot table of play counts per UTC hour from new log files.

    No watermark is set, so late-arriving plays always count toward their event-time hour.
    """
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    source = arrivals(
        stream_session,
        log,
        LOG_SCHEMA,
        checkpoint,
        files_per_batch,
        log_fields,
        ["ts", "page"],
    )
    with source as events:
        counts = plays_by_calendar_hour(events)
        table = SnapshotTable(spark, output, counts.schema)
        for_each_batch(
            counts, lambda batch_df, _: table.replace(batch_df), checkpoint, "complete"
        )
    return table.read()


def read_streamed_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table maintained by :func:`stream_star_load`; it is empty until first written."""
    path = join_path(location, name)
    if name == "users":
        return current_listeners_table(spark, path).read()
    if not glob(spark, path):
        return create_small_dataframe(spark, [], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        path, recursiveFileLookup=True
    )


def _load_batch(location: str, events: DataFrame, number: int) -> None:
    """Idempotently load a micro-batch into the fact table and the time and user dimensions."""
    spark = events.sparkSession
    read_table = partial(read_streamed_table, spark, location)

    def load_plays(plays: DataFrame) -> None:
        valid_df = drop_incomplete_rows(
            {
                FACT_TABLE: star_schema.build_play_fact(
                    plays, read_table("staging_songs")
                )
            }
        )[FACT_TABLE]
        fact_df = write_parquet(
            valid_df, join_path(location, FACT_TABLE, f"batch={number}")
        )
        # Filter to the batch's time range so Parquet min/max statistics can skip other files.
        time_bounds = (
            fact_df.agg(agg_fn("start_time")).scalar() for agg_fn in (F.min, F.max)
        )
        existing_times = read_table("time").filter(
            F.col("start_time").between(*time_bounds)
        )
        new_times = star_schema.build_time_dimension(fact_df).join(
            existing_times, "start_time", "left_anti"
        )
        new_times.write.mode("append").parquet(join_path(location, "time"))

    def load_listeners(plays: DataFrame) -> None:
        listeners = current_listeners_table(spark, join_path(location, "users"))
        listeners.add(listeners.contest(build_listener_updates(plays)).winners)

    with cached(star_schema.extract_plays(events)) as plays:
        run_concurrently(
            spark, [partial(load_plays, plays), partial(load_listeners, plays)]
        )


def _validate_keys(spark: SparkSession, location: str) -> None:
    validation_session = spark.newSession()
    views = {name: generate_unique_name(name) for name in REQUIRED_COLUMNS}
    for name, view in views.items():
        read_streamed_table(validation_session, location, name).createTempView(view)
    require_checks(validation_session, build_null_key_checks(views))


def stream_star_load(
    spark: SparkSession,
    log: str,
    songs: str,
    location: str,
    files_per_batch: int | None = None,
    log_fields: Fields = None,
    song_fields: Fields = None,
) -> DataFrame:
    """Update the fact table and all four dimensions for new log files, then validate their keys.

    Songs and artists are reloaded from ``songs``, each log file's plays are appended once, and
    ``users`` holds each listener as of their latest play. Rows with null keys are dropped.
    Returns the stored plays with their song's ``release_year`` and listener's ``current_level``.
    """
    require_no_overlap(spark, location, log, songs)
    raw_songs = read_records(
        spark, [songs], CATALOG_SCHEMA, song_fields, SONG_FIELDS
    ).drop("_file")
    catalog = write_parquet(raw_songs, join_path(location, "staging_songs"))
    dimensions = {
        "songs": star_schema.build_song_dimension(catalog),
        "artists": star_schema.build_artist_dimension(catalog),
    }
    write_outputs(spark, location, drop_incomplete_rows(dimensions), write_parquet)

    checkpoint = join_path(location, "progress")
    source = arrivals(
        spark, log, LOG_SCHEMA, checkpoint, files_per_batch, log_fields, PLAY_FIELDS
    )
    with source as events:
        for_each_batch(events, partial(_load_batch, location), checkpoint)
    _validate_keys(spark, location)

    read_table = partial(read_streamed_table, spark, location)
    release_years = (
        read_table("songs")
        .groupBy("song_id")
        .agg(F.max("release_year").alias("release_year"))
    )
    user_levels = read_table("users").select(
        "user_id", F.col("plan_level").alias("current_level")
    )
    return (
        read_table(FACT_TABLE)
        .join(release_years, "song_id", "left")
        .join(user_levels, "user_id", "left")
        .select(
            "user_id",
            "session_id",
            "song_id",
            "start_time",
            "release_year",
            "current_level",
        )
    )
