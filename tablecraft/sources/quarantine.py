"""Load JSON Lines from a landing directory and quarantine malformed lines."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.folders import require_no_overlap
from tablecraft.sources.json_files import Fields, parse_lines, write_json_lines
from tablecraft.sources.tables import Schema, write_with_observation

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "file string, line string"


def get_quarantine_path(landing_path: str) -> str:
    """Return the quarantine path, a sibling of ``landing_path`` because its data is unvalidated."""
    return f"{landing_path.rstrip('/')}_quarantine"


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the data columns of the well-formed records from :func:`parse_lines`."""
    return parsed_df.filter(~F.col("malformed")).drop("file", "line", "malformed")


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file`` and ``line`` of the malformed records from :func:`parse_lines`."""
    return parsed_df.filter("malformed").select("file", "line")


def load_with_quarantine(
    spark: SparkSession,
    landing_path: str,
    schema: Schema,
    write: Callable[[DataFrame], DataFrame],
    fields: Fields = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Pass valid records to ``write`` and overwrite the quarantine with the malformed lines.

    Malformed lines are counted during the write, so the input is only rescanned if there are any.
    """
    quarantine_path = quarantine_path or get_quarantine_path(landing_path)
    require_no_overlap(spark, quarantine_path, landing_path)
    parsed_df = parse_lines(
        spark.read.text(landing_path, recursiveFileLookup=True), schema, fields
    )
    stored_df, malformed_count = write_with_observation(
        parsed_df,
        F.count_if("malformed"),
        lambda observed_df: write(select_valid_records(observed_df)),
    )
    write_json_lines(
        select_malformed_lines(parsed_df if malformed_count else parsed_df.limit(0)),
        quarantine_path,
    )
    if malformed_count:
        logger.warning(
            "%d broken lines of %s are in %s",
            malformed_count,
            landing_path,
            quarantine_path,
        )
    return stored_df
