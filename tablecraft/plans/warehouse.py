"""Load the music warehouse by full refresh, date backfill, or listener upsert.

If a source uses different field names, ``log_fields`` and ``song_fields`` either map columns to
source fields, as in ``{"user_id": "userId"}``, or list a JSON path for each column.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import lookup
from tablecraft.functions.keys import numeric_id
from tablecraft.operators.cleaning import drop_missing, is_incomplete
from tablecraft.operators.merging import MergedTable
from tablecraft.operators.profile import row_counts
from tablecraft.operators.quality import (
    QualityCheck,
    check_results_table,
    require_checks,
)
from tablecraft.plans import star_schema
from tablecraft.plans.clickstream import LOG_SCHEMA
from tablecraft.plans.star_schema import (
    PLAY_FIELDS,
    REQUIRED_COLUMNS,
    SONG_FIELDS,
    TABLE_SCHEMAS,
)
from tablecraft.session import run_concurrently
from tablecraft.sources import catalog
from tablecraft.sources.folders import qualify_path, join_path
from tablecraft.sources.json_files import Fields
from tablecraft.sources.snapshots import SnapshotTable
from tablecraft.sources.staging import (
    RUN_DATE,
    list_available_dates,
    read_records,
    stage_json,
)
from tablecraft.sources.tables import write_with_observation

FACT_TABLE = "songplays"

# ``last_item`` is stored only as a tiebreaker between the stored play and those in later batches.
CURRENT_LISTENER_SCHEMA = """
    user_id bigint, first_name string, last_name string, gender string, plan_level string,
    last_ts bigint, last_item bigint
"""


@dataclass(frozen=True)
class Warehouse:
    """The seven tables of ``database``, each stored in a Parquet directory under ``location``."""

    spark: SparkSession
    location: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Return the warehouse at ``location``, deriving the database name from the path's hash."""
        digest = hashlib.sha256(qualify_path(spark, location).encode()).hexdigest()
        return cls(spark, location, f"music_{digest[:16]}")

    def table(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table."""
        return self.spark.table(self.table(name))

    def create(self, *names: str) -> None:
        """Create the named external tables if they do not exist, preserving any existing data."""
        self._declare(catalog.external_table, names)

    def recreate(self) -> None:
        """Drop and recreate all tables in preparation for a full refresh."""
        self._declare(catalog.recreate_table, list(TABLE_SCHEMAS))

    def _declare(self, create_fn: Callable[..., None], names: Sequence[str]) -> None:
        def create_table(name: str) -> None:
            path = join_path(self.location, name)
            partition_columns = [RUN_DATE] if name == FACT_TABLE else []
            create_fn(
                self.spark,
                self.table(name),
                TABLE_SCHEMAS[name],
                path,
                partition_by=partition_columns,
            )

        catalog.create_database(self.spark, self.database, self.location)
        run_concurrently(self.spark, [partial(create_table, name) for name in names])

    def stage_events(
        self,
        log_template: str,
        run_dates: Sequence[date] | None = None,
        fields: Fields = None,
    ) -> DataFrame:
        """Overwrite ``staging_events`` with the logs for ``run_dates`` (all dates by default)."""
        return stage_json(
            self.spark,
            self.table("staging_events"),
            log_template,
            run_dates,
            fields=fields,
            required=PLAY_FIELDS,
            parsers={"user_id": numeric_id},
        )

    def stage_songs(self, songs: str, fields: Fields = None) -> DataFrame:
        """Overwrite ``staging_songs`` with the records in the ``songs`` directory."""
        table = self.table("staging_songs")
        return stage_json(self.spark, table, songs, fields=fields, required=SONG_FIELDS)

    def replace_dimension(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dimension table with ``df`` and return the stored table."""
        catalog.load_dimension(df, self.table(name), "truncate")
        return self.read(name)

    def extend_dimension(self, name: str, df: DataFrame) -> None:
        """Append only new rows to a dimension. Nothing is rewritten, and retries are idempotent."""
        catalog.load_dimension(df.subtract(self.read(name)), self.table(name), "append")

    def require_keys(self, run_dates: Sequence[date] | None = None) -> None:
        """Raise if any key is null. If given, ``run_dates`` limits the fact partitions scanned."""
        tables = {name: self.table(name) for name in REQUIRED_COLUMNS}
        if run_dates:
            date_literals = ", ".join(f"DATE '{run_date}'" for run_date in run_dates)
            tables[FACT_TABLE] = (
                f"(SELECT * FROM {tables[FACT_TABLE]} WHERE {RUN_DATE} IN ({date_literals}))"
            )
        require_checks(self.spark, build_null_key_checks(tables))


def build_null_key_checks(tables: Mapping[str, str]) -> list[QualityCheck]:
    """Build a null-key check per table; ``tables`` maps names to SQL identifiers or subqueries."""
    return [
        QualityCheck(
            name,
            f"SELECT count(*) FROM {table} WHERE {REQUIRED_COLUMNS[name][0]} IS NULL",
        )
        for name, table in tables.items()
    ]


def _stage_sources(
    warehouse: Warehouse,
    log_template: str,
    songs: str,
    log_fields: Fields,
    song_fields: Fields,
    run_dates: Sequence[date] | None = None,
) -> dict[str, DataFrame]:
    """Stage events and songs, then return the candidate rows keyed by table name."""
    events, song_catalog = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.stage_events, log_template, run_dates, log_fields),
            partial(warehouse.stage_songs, songs, song_fields),
        ],
    )
    return star_schema.build_candidate_tables(events, song_catalog)


def drop_incomplete_rows(candidates: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop rows with a missing value in a required column from each candidate table."""
    return {
        name: drop_missing(df, REQUIRED_COLUMNS[name])
        for name, df in candidates.items()
    }


def run_star_load(
    spark: SparkSession,
    log_template: str,
    songs: str,
    location: str,
    database: str = "music",
    log_fields: Fields = None,
    song_fields: Fields = None,
) -> DataFrame:
    """Run a full refresh of the warehouse from all logs and song records, then validate its keys.

    Rows with a missing value in a required column are rejected and counted during the write.
    Returns each table's ``loaded_rows`` and ``rejected_rows``.
    """
    warehouse = Warehouse(spark, location, database)
    warehouse.recreate()
    candidates = _stage_sources(warehouse, log_template, songs, log_fields, song_fields)
    candidates[FACT_TABLE] = candidates[FACT_TABLE].hint("rebalance", RUN_DATE)

    def write_valid_rows(name: str, df: DataFrame) -> None:
        df = drop_missing(df, REQUIRED_COLUMNS[name])
        if name == FACT_TABLE:
            catalog.load_fact(df, warehouse.table(FACT_TABLE))
            name = "time"
            df = star_schema.build_time_dimension(warehouse.read(FACT_TABLE))
        warehouse.replace_dimension(name, df)

    def load_table(name: str, df: DataFrame) -> int:
        rejected_count = F.count_if(is_incomplete(df, REQUIRED_COLUMNS[name]))
        return write_with_observation(
            df, rejected_count, partial(write_valid_rows, name)
        )[1]

    rejected_counts = run_concurrently(
        spark, [partial(load_table, *table) for table in candidates.items()]
    )
    warehouse.require_keys()

    loaded_tables = {name: warehouse.read(name) for name in TABLE_SCHEMAS}
    rejected_rows = F.zeroifnull(
        lookup("table_name", dict(zip(candidates, rejected_counts)))
    )
    counts = row_counts(loaded_tables, "table_name", "loaded_rows")
    return counts.withColumn("rejected_rows", rejected_rows.cast("bigint"))


def run_star_backfill(
    spark: SparkSession,
    log_template: str,
    songs: str,
    location: str,
    first_date: date,
    last_date: date | None = None,
    database: str = "music",
    log_fields: Fields = None,
    song_fields: Fields = None,
) -> DataFrame:
    """Backfill a date or date range, overwriting only the fact partitions for those dates.

    Each run date maps to one fact partition, and only new rows are appended to dimensions, so dates
    can be reloaded in any order. Returns :func:`daily_fact_summary` of the stored fact table.
    """
    last_date = last_date or first_date
    run_dates = list_available_dates(spark, log_template, first_date, last_date)
    if not run_dates:
        raise FileNotFoundError(
            f"{log_template} has no drop from {first_date} to {last_date}"
        )
    warehouse = Warehouse(spark, location, database)
    warehouse.create(*TABLE_SCHEMAS)
    tables = drop_incomplete_rows(
        _stage_sources(
            warehouse, log_template, songs, log_fields, song_fields, run_dates
        )
    )
    catalog.overwrite_date_partitions(
        tables.pop(FACT_TABLE), warehouse.table(FACT_TABLE), RUN_DATE, run_dates
    )
    loaded_facts = warehouse.read(FACT_TABLE).filter(F.col(RUN_DATE).isin(run_dates))
    tables["time"] = star_schema.build_time_dimension(loaded_facts)
    run_concurrently(
        spark, [partial(warehouse.extend_dimension, *table) for table in tables.items()]
    )
    warehouse.require_keys(run_dates)
    return daily_fact_summary(warehouse.read(FACT_TABLE))


def run_star_checks(
    spark: SparkSession,
    location: str,
    database: str = "music",
    checks: Sequence[Mapping[str, object]] | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Run data quality checks on a loaded warehouse and raise if any fail.

    Each check has a ``name``, an ``sql`` query over the tables of ``database``, and the ``expected``
    value of its first cell (default 0). Runs the null-key checks by default. Returns the results.
    """
    warehouse = Warehouse(spark, location, database)
    warehouse.create(*TABLE_SCHEMAS)
    if checks is None:
        quality_checks = build_null_key_checks(
            {name: warehouse.table(name) for name in REQUIRED_COLUMNS}
        )
    else:
        quality_checks = [QualityCheck(**check) for check in checks]
    return check_results_table(
        spark, require_checks(spark, quality_checks, fail_fast=fail_fast), "string"
    )


def daily_fact_summary(fact: DataFrame) -> DataFrame:
    """Count fact rows, rows matched to a song, and distinct listeners per UTC ``play_date``."""
    return fact.groupBy(F.col("start_time").cast("date").alias("play_date")).agg(
        F.count("*").alias("fact_rows"),
        F.count("song_id").alias("matched_rows"),
        F.count_distinct("user_id").alias("listeners"),
    )


def current_listeners_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of each listener's attributes as of their latest play."""
    order_columns = [
        "last_ts",
        "last_item",
        "plan_level",
        "first_name",
        "last_name",
        "gender",
    ]
    base_table = SnapshotTable(spark, path, CURRENT_LISTENER_SCHEMA)
    return MergedTable(base_table, ["user_id"], order_columns, latest=True)


def build_listener_updates(events: DataFrame) -> DataFrame:
    """Build an update row for :func:`current_listeners_table` from each play with a user ID."""
    identified_plays = drop_missing(star_schema.extract_plays(events), ["user_id"])
    return identified_plays.withColumnsRenamed(
        {"ts": "last_ts", "item_in_session": "last_item"}
    )


def upsert_listeners(events: DataFrame, path: str) -> DataFrame:
    """Upsert a batch into :func:`current_listeners_table`, writing only changed listeners.

    An older play never overwrites a newer one, so batches can be replayed or arrive out of order.
    """
    table = current_listeners_table(events.sparkSession, path)
    table.add(table.contest(build_listener_updates(events)).winners)
    return table.read().drop("last_item")


def run_listener_upsert(
    spark: SparkSession, log: str, table: str, log_fields: Fields = None
) -> DataFrame:
    """Upsert the plays from a JSON Lines log directory into the current listeners table."""
    return upsert_listeners(
        read_records(spark, [log], LOG_SCHEMA, log_fields, PLAY_FIELDS), table
    )
