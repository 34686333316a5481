"""Queries over the music service's event log."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.functions.custom import apply_batches, apply_row_batches, apply_scalar
from tablecraft.operators.profile import top_k_by_count, value_counts
from tablecraft.plans import clickstream
from tablecraft.sources.tables import read_table


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_log", clickstream.LOG_SCHEMA)


def events_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per page, sorted by page name."""
    return value_counts(read_log(spark, data_dir), ["page"], "events").orderBy("page")


EVENTS_BY_PAGE_SQL = "SELECT page, count(*) AS events FROM listen_log GROUP BY ALL"


def plays_by_hour(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Count song plays per hour of the day."""
    return clickstream.plays_by_hour(read_log(spark, data_dir), time_zone)


PLAYS_BY_HOUR_SQL = """
SELECT hour(epoch_ms(ts))::INT AS hour, count(*) AS plays
FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
"""


def downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with the listener's number of plan downgrades at or after that event."""
    return clickstream.label_downgrade_phases(read_log(spark, data_dir))


DOWNGRADE_PHASES_SQL = """
WITH flagged AS (
    SELECT user_id, session_id, ts, page, plan_level,
           (page IS NOT DISTINCT FROM 'Submit Downgrade')::INT AS downgraded
    FROM listen_log
    WHERE user_id <> '' AND session_id IS NOT NULL
)
SELECT *, (sum(downgraded) OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST))::BIGINT AS phase
FROM flagged
"""


def plays_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of songs a listener plays between home page visits."""
    return clickstream.plays_between_home_visits(read_log(spark, data_dir))


PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH numbered AS (
    SELECT user_id, page,
           count(*) FILTER (page = 'Home')
               OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS period
    FROM listen_log
), counted AS (
    SELECT count(*) AS n FROM numbered WHERE page = 'NextSong' GROUP BY user_id, period
)
SELECT count(*) AS periods, coalesce(sum(n), 0)::BIGINT AS plays, avg(n) AS mean_plays FROM counted
"""


def home_visit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listener's plays per period between home page visits, in strict event order."""
    return clickstream.home_visit_periods(read_log(spark, data_dir))


HOME_VISIT_PERIODS_SQL = """
WITH numbered AS (
    SELECT user_id, page,
           count(*) FILTER (page = 'Home') OVER (
               PARTITION BY user_id
               ORDER BY ts DESC NULLS LAST, item_in_session DESC NULLS LAST, page
               ROWS UNBOUNDED PRECEDING
           ) AS period
    FROM listen_log
    WHERE page IN ('Home', 'NextSong')
)
SELECT user_id, period, count(*) AS plays FROM numbered WHERE page = 'NextSong' GROUP BY ALL
"""


def pages_unseen_by_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages never visited by anonymous users."""
    return clickstream.pages_unseen_by_anonymous(read_log(spark, data_dir))


PAGES_UNSEEN_BY_ANONYMOUS_SQL = """
SELECT page FROM listen_log EXCEPT SELECT page FROM listen_log WHERE user_id = ''
"""


def listeners_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct listeners per gender."""
    return clickstream.count_listeners_by(read_log(spark, data_dir), "gender")


LISTENERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT user_id) AS listeners FROM listen_log GROUP BY ALL
"""


def most_played_artist(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` artists by play count."""
    return top_k_by_count(
        clickstream.plays(read_log(spark, data_dir)), "artist", k, "plays"
    )


MOST_PLAYED_ARTIST_SQL = """
SELECT artist, count(*) AS plays
FROM listen_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY ALL
ORDER BY plays DESC, artist
LIMIT 1
"""


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, for logs too large for exact distinct counts."""
    return clickstream.approx_daily_listeners(read_log(spark, data_dir))


def custom_function_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs by lowercase title using a Python UDF called from SQL."""
    groups = clickstream.group_titles(spark, read_log(spark, data_dir), str.lower)
    return groups.withColumnRenamed("result", "title_lower")


CUSTOM_FUNCTION_TITLES_SQL = """
SELECT lower(song) AS title_lower, count(*) AS row_count, count(DISTINCT song) AS spellings
FROM listen_log
WHERE song IS NOT NULL
GROUP BY ALL
"""


def custom_function_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive three columns per event using scalar, vectorized and multi-column vectorized UDFs."""
    downgrade_page = clickstream.DOWNGRADE_PAGE

    def get_utc_hour(epoch_ms):
        return None if epoch_ms is None else epoch_ms // 3_600_000 % 24

    def is_downgrade(pages):
        return pages.eq(downgrade_page).fillna(False)

    def is_identified(pdf):
        return pdf.user_id.fillna("").ne("") & pdf.session_id.notna()

    return read_log(spark, data_dir).select(
        "user_id",
        "session_id",
        "ts",
        "page",
        apply_scalar(get_utc_hour, "ts", skip_nulls=False).alias("hour_text"),
        apply_batches(is_downgrade, "page", "int").alias("downgraded"),
        apply_row_batches(is_identified, ["user_id", "session_id"], "boolean").alias(
            "identified"
        ),
    )


CUSTOM_FUNCTION_COLUMNS_SQL = """
SELECT user_id, session_id, ts, page, hour(epoch_ms(ts))::VARCHAR AS hour_text,
       (page IS NOT DISTINCT FROM 'Submit Downgrade')::INT AS downgraded,
       coalesce(user_id, '') <> '' AND session_id IS NOT NULL AS identified
FROM listen_log
"""
