"""Listening behaviour analytics over a music service's clickstream events."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import indicator
from tablecraft.functions.custom import register_sql_function
from tablecraft.functions.dates import (
    SECONDS_PER_HOUR,
    epoch_ms_to_timestamp,
    hour_of_day,
)
from tablecraft.operators.cleaning import drop_missing
from tablecraft.operators.periods import (
    event_phase,
    events_per_period,
    mean_events_between,
)
from tablecraft.operators.profile import value_counts
from tablecraft.sources.catalog import sql_over_views
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.folders import require_no_overlap
from tablecraft.sources.json_files import read_json_lines
from tablecraft.sources.tables import from_values

# ``ts`` and ``registration`` are epoch milliseconds. Anonymous visitors have an empty ``user_id``.
LOG_SCHEMA = """
    user_id string, session_id bigint, item_in_session bigint, ts bigint, page string, auth string,
    http_method string, http_status bigint, plan_level string, first_name string, last_name string,
    gender string, registration bigint, user_location string, user_agent string, artist string,
    song string, song_length double
"""

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"

# HyperLogLog sketches with 2^14 registers: 8 KB per group, with a standard error of 0.8%.
_SKETCH_BITS = 14


def _is_page(page: str) -> Column:
    return F.col("page") == page


def plays(log: DataFrame) -> DataFrame:
    """Filter the log to song play events."""
    return log.filter(_is_page(PLAY_PAGE))


def log_date() -> Column:
    """Return a column expression for the event's UTC date."""
    return epoch_ms_to_timestamp("ts").cast("date")


def plays_by_hour(log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count plays by hour of day in ``time_zone``, across all dates."""
    hours_df = plays(log).select(hour_of_day("ts", time_zone).alias("hour")).dropna()
    return value_counts(hours_df, ["hour"], "plays")


def plays_by_calendar_hour(log: DataFrame) -> DataFrame:
    """Count plays by UTC date and hour. Also supports streaming DataFrames."""
    hour_start = epoch_ms_to_timestamp("ts", SECONDS_PER_HOUR).alias("hour_start")
    return value_counts(plays(log).select(hour_start).dropna(), ["hour_start"], "plays")


def label_downgrade_phases(log: DataFrame) -> DataFrame:
    """Label identified users' events with a ``downgraded`` flag and a ``phase`` number.

    ``phase`` counts the user's remaining downgrades. A downgrade event belongs to the phase it
    ends, and events after the last downgrade are in phase 0.
    """
    events_df = drop_missing(log, ["user_id", "session_id"], blank=True).select(
        "user_id",
        "session_id",
        "ts",
        "page",
        "plan_level",
        indicator(_is_page(DOWNGRADE_PAGE)).alias("downgraded"),
    )
    return event_phase(events_df, "user_id", "ts", _is_page(DOWNGRADE_PAGE))


def plays_between_home_visits(log: DataFrame) -> DataFrame:
    """Compute the mean number of plays between home page visits.

    Returns one row with ``periods``, ``plays`` and ``mean_plays``, excluding periods with no plays.
    """
    summary_df = mean_events_between(
        log, "user_id", "ts", _is_page(HOME_PAGE), _is_page(PLAY_PAGE)
    )
    return summary_df.toDF("periods", "plays", "mean_plays")


def home_visit_periods(log: DataFrame) -> DataFrame:
    """Count each user's plays per period between home page visits.

    Timestamp ties are broken by ``item_in_session``.
    """
    periods_df = events_per_period(
        log,
        "user_id",
        "ts",
        _is_page(HOME_PAGE),
        _is_page(PLAY_PAGE),
        ["item_in_session"],
    )
    return periods_df.withColumnRenamed("events", "plays")


def pages_unseen_by_anonymous(log: DataFrame) -> DataFrame:
    """Return the logged pages that have no anonymous visits, using a single scan."""
    visits_df = log.groupBy("page").agg(
        F.count_if(F.col("user_id") == "").alias("anonymous")
    )
    return visits_df.filter(F.col("anonymous") == 0).select("page")


def count_listeners_by(log: DataFrame, group_col: str) -> DataFrame:
    """Return the exact count of distinct non-null user IDs for each value of ``group_col``."""
    return log.groupBy(group_col).agg(F.count_distinct("user_id").alias("listeners"))


def approx_daily_listeners(log: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user count per UTC date.

    Excludes anonymous visitors. Shuffles HyperLogLog sketches instead of user IDs.
    """
    sketch = F.hll_sketch_agg("user_id", _SKETCH_BITS)
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so that the
    # same set of IDs always gives the same estimate, regardless of duplicates or partitioning.
    listener_count = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        drop_missing(log, ["user_id", "ts"], blank=True)
        .groupBy(log_date().alias("log_date"))
        .agg(F.count("*").alias("event_count"), listener_count.alias("listeners"))
    )


def group_titles(
    spark: SparkSession,
    titles: DataFrame | Sequence[str],
    key_func: Callable[[str], object],
    result_type: str = "string",
) -> DataFrame:
    """Group song titles from a log DataFrame or a local sequence by ``key_func``.

    Returns the grouping key (``result``), its ``row_count`` and its number of distinct titles
    (``spellings``). Titles are pre-aggregated so the Python UDF runs once per distinct title.
    """
    if not isinstance(titles, DataFrame):
        titles = from_values(spark, titles, "song")
    register_sql_function(spark, "title_function", key_func, result_type)
    return sql_over_views(
        spark,
        """
        SELECT title_function(song) AS result, sum(events) AS row_count, count(*) AS spellings
        FROM counted_titles
        GROUP BY result
        """,
        counted_titles=value_counts(titles.dropna(subset="song"), ["song"], "events"),
    )


def run_log_to_csv(
    spark: SparkSession, log: str, output: str, schema: str | None = None
) -> DataFrame:
    """Convert a JSON Lines log to CSV with a header, inferring the schema if none is given."""
    require_no_overlap(spark, output, log)
    return write_csv(read_json_lines(spark, log, schema, strict=True), output)
