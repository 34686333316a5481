"""Build individual star schema tables from the raw log and catalog, and validate their keys.

Invalid rows are deliberately kept so that the data quality checks can detect them.
"""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.quality import check_results_table, run_checks
from tablecraft.plans import star_schema
from tablecraft.plans.warehouse import FACT_TABLE, Warehouse, build_null_key_checks
from tablecraft.reports.clickstream import read_log
from tablecraft.sources.catalog import load_fact
from tablecraft.sources.scratch import generate_scratch_path
from tablecraft.sources.tables import read_table


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog", star_schema.CATALOG_SCHEMA)


def _init_warehouse(spark: SparkSession, output: str | None, table: str) -> Warehouse:
    warehouse = Warehouse.at(spark, output or generate_scratch_path(spark, "warehouse"))
    warehouse.create(table)
    return warehouse


PLAY_FACT_CTE = """
WITH plays AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN user_id::BIGINT END
                   AS user_id
           ),
           date_trunc('second', epoch_ms(ts)) AS start_time
    FROM listen_log
    WHERE page = 'NextSong'
), fact AS (
    SELECT md5(session_id::VARCHAR || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS play_id,
           start_time, user_id, plan_level, song_id, artist_id, session_id,
           user_location, user_agent
    FROM plays
    LEFT JOIN (SELECT * FROM song_catalog WHERE isfinite(duration))
      ON song = title AND artist = artist_name AND round(song_length) = round(duration)
)
"""


def play_fact(
    spark: SparkSession, data_dir: str, output: str | None = None, append: bool = False
) -> DataFrame:
    """Load the song play fact table with each play's surrogate key, start time and catalog IDs."""
    warehouse = _init_warehouse(spark, output, FACT_TABLE)
    fact_df = star_schema.build_play_fact(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
    load_fact(fact_df, warehouse.table(FACT_TABLE), append)
    return warehouse.read(FACT_TABLE).drop("run_date")


PLAY_FACT_SQL = f"{PLAY_FACT_CTE} SELECT * FROM fact"


def user_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the user dimension from song play events."""
    users_df = star_schema.build_user_dimension(read_log(spark, data_dir))
    return _init_warehouse(spark, output, "users").replace_dimension("users", users_df)


USER_DIMENSION_SQL = f"""{PLAY_FACT_CTE}
SELECT DISTINCT user_id, first_name, last_name, gender, plan_level FROM plays
"""


def artist_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the artist dimension from the catalog."""
    artists_df = star_schema.build_artist_dimension(read_catalog(spark, data_dir))
    return _init_warehouse(spark, output, "artists").replace_dimension(
        "artists", artists_df
    )


ARTIST_DIMENSION_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_catalog
"""


def time_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None, unique: bool = True
) -> DataFrame:
    """Load the time dimension with one row per distinct play start time, truncated to seconds.

    If ``unique`` is false, load one row per fact row instead.
    """
    log_df = read_log(spark, data_dir)
    if unique:
        start_times_df = star_schema.extract_start_times(log_df)
    else:
        start_times_df = star_schema.build_play_fact(
            log_df, read_catalog(spark, data_dir)
        )
    time_df = star_schema.build_time_dimension(start_times_df, unique)
    return _init_warehouse(spark, output, "time").replace_dimension("time", time_df)


TIME_DIMENSION_SQL = f"""{PLAY_FACT_CTE}
SELECT DISTINCT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       week(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM plays
WHERE start_time IS NOT NULL
"""


def star_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the candidate rows of the fact table and three dimensions for null keys."""
    tables = star_schema.build_candidate_tables(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
    views = {name: f"candidate_{name}" for name in tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(views[name])
    return check_results_table(
        spark, run_checks(spark, build_null_key_checks(views))
    ).drop("error")


STAR_QUALITY_CHECKS_SQL = f"""{PLAY_FACT_CTE}, found(check_name, actual) AS (
    SELECT 'songplays', count(*) FROM fact WHERE play_id IS NULL
    UNION ALL
    SELECT 'users', count(DISTINCT (first_name, last_name, gender, plan_level))
    FROM plays WHERE user_id IS NULL
    UNION ALL
    SELECT 'songs', count(DISTINCT (title, artist_id, release_year, duration))
    FROM song_catalog WHERE song_id IS NULL
    UNION ALL
    SELECT 'artists',
           count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
    FROM song_catalog WHERE artist_id IS NULL
)
SELECT check_name, 0::BIGINT AS expected, actual, actual = 0 AS passed FROM found
"""
