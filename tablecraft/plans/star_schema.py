"""Build the music warehouse's star schema: a song play fact table and four dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.dates import epoch_ms_to_timestamp, time_parts
from tablecraft.functions.keys import numeric_id, surrogate_key
from tablecraft.functions.numbers import finite_or_null
from tablecraft.operators.profile import value_counts
from tablecraft.plans.clickstream import LOG_SCHEMA, log_date, plays
from tablecraft.sources.staging import RUN_DATE

CATALOG_SCHEMA = """
    song_id string, title string, artist_id string, artist_name string, artist_location string,
    artist_latitude double, artist_longitude double, duration double, release_year int,
    num_songs int
"""

# ``run_date`` is the date of a row's source log batch and the fact table's partition column.
TABLE_SCHEMAS = {
    "staging_events": LOG_SCHEMA.replace("user_id string", "user_id bigint")
    + ", run_date date",
    "staging_songs": CATALOG_SCHEMA,
    "songplays": """
        play_id string, start_time timestamp_ntz, user_id bigint, plan_level string, song_id string,
        artist_id string, session_id bigint, user_location string, user_agent string, run_date date
    """,
    "users": """
        user_id bigint, first_name string, last_name string, gender string, plan_level string
    """,
    "songs": "song_id string, title string, artist_id string, release_year int, duration double",
    "artists": """
        artist_id string, artist_name string, artist_location string,
        artist_latitude double, artist_longitude double
    """,
    "time": """
        start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int
    """,
}

# Required source fields. Without them, a load would produce only rejected rows or unmatched plays.
PLAY_FIELDS = ["user_id", "session_id", "ts", "page"]
SONG_FIELDS = ["song_id", "title", "artist_id", "artist_name", "duration"]

# Non-nullable columns for each table. The first is the table's key.
REQUIRED_COLUMNS = {
    "songplays": ["play_id", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
}


def extract_plays(events: DataFrame) -> DataFrame:
    """Return play events from a raw or staged log, with ``user_id`` as a number or null."""
    if dict(events.dtypes)["user_id"] == "string":
        events = events.withColumn("user_id", numeric_id("user_id"))
    return plays(events)


def _round_to_seconds(duration_col: str) -> Column:
    return F.round(finite_or_null(duration_col))


def build_play_fact(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table by left-joining plays to the catalog on title, artist and duration.

    Each play yields one row per matching catalog row, or one with null song and artist IDs if none
    match. Durations are rounded to whole seconds for the join. Unstaged events use their own UTC
    date as ``run_date``. ``events`` may be a streaming DataFrame.
    """
    # Spark cannot split skewed partitions on the right of a left join, so pre-aggregate duplicates.
    song_counts = value_counts(
        catalog.withColumn("seconds", _round_to_seconds("duration")),
        ["song_id", "artist_id", "title", "artist_name", "seconds"],
        "copies",
    )
    join_conditions = [
        F.col("song") == F.col("title"),
        F.col("artist") == F.col("artist_name"),
        _round_to_seconds("song_length") == F.col("seconds"),
    ]
    return (
        extract_plays(events)
        .join(song_counts, join_conditions, "left")
        .withColumn("copy", F.explode_outer(F.sequence(F.lit(1), "copies")))
        .withColumn("start_time", epoch_ms_to_timestamp("ts"))
        .select(
            surrogate_key("session_id", "start_time").alias("play_id"),
            "start_time",
            "user_id",
            "plan_level",
            "song_id",
            "artist_id",
            "session_id",
            "user_location",
            "user_agent",
            RUN_DATE if RUN_DATE in events.columns else log_date().alias(RUN_DATE),
        )
    )


def build_user_dimension(events: DataFrame) -> DataFrame:
    """Return distinct users from play events; a user with plays on both plans has two rows."""
    columns = ("user_id", "first_name", "last_name", "gender", "plan_level")
    return extract_plays(events).select(*columns).distinct()


def build_song_dimension(catalog: DataFrame) -> DataFrame:
    """Return distinct songs from the catalog."""
    return catalog.select(
        "song_id", "title", "artist_id", "release_year", "duration"
    ).distinct()


def build_artist_dimension(catalog: DataFrame) -> DataFrame:
    """Return distinct catalog artists; an ID with multiple names or locations has multiple rows."""
    columns = (
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    )
    return catalog.select(*columns).distinct()


def extract_start_times(events: DataFrame) -> DataFrame:
    """Return each play's ``start_time``, for building the time dimension without the fact table."""
    return plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time"))


def build_time_dimension(fact: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Derive calendar columns for each non-null ``start_time``, deduplicating by default."""
    times = fact.select("start_time").dropna()
    return (times.distinct() if deduplicate else times).withColumns(
        time_parts("start_time")
    )


def build_candidate_tables(
    events: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build the candidate rows for each table in ``REQUIRED_COLUMNS``, before validation."""
    return {
        "songplays": build_play_fact(events, catalog),
        "users": build_user_dimension(events),
        "songs": build_song_dimension(catalog),
        "artists": build_artist_dimension(catalog),
    }
