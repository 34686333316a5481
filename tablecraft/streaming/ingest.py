"""Helpers for file streams that process all available files and then stop.

The ``checkpoint`` directory tracks processed files. It must be on shared storage and be retained
for the lifetime of its sink. Schedule a job as often as its results should refresh.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablecraft.sources.folders import join_path
from tablecraft.sources.json_files import Fields, parse_lines, require_fields
from tablecraft.sources.quarantine import select_malformed_lines, select_valid_records
from tablecraft.sources.tables import Schema, as_struct

logger = logging.getLogger(__name__)


def _read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path, recursiveFileLookup=True)


def read_json_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    field_names: Fields = None,
) -> DataFrame:
    """Stream well-formed records from nested JSON Lines directories; type mismatches become null.

    ``files_per_batch`` splits a backlog into micro-batches, so an interruption loses less work.
    ``field_names`` maps schema columns to differently named source fields, or lists JSON paths.
    """
    return select_valid_records(
        parse_lines(
            _read_text_stream(spark, path, files_per_batch), schema, field_names
        )
    )


@contextmanager
def arrivals(
    spark: SparkSession,
    path: str,
    schema: Schema,
    checkpoint: str,
    files_per_batch: int | None = None,
    fields: Fields = None,
    required: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield a :func:`read_json_stream` stream while a second query quarantines malformed lines.

    Each malformed line is appended once to ``<checkpoint>/quarantine/lines`` with its source file.
    Raises an error if the field for a ``required`` column is missing from every record.
    """
    require_fields(spark, path, as_struct(schema).names, fields, required)
    quarantine_dir = join_path(checkpoint, "quarantine")
    malformed_df = select_malformed_lines(
        parse_lines(_read_text_stream(spark, path, files_per_batch), StructType())
    )
    writer = malformed_df.writeStream.format("json").option(
        "path", join_path(quarantine_dir, "lines")
    )
    with _running_query(writer, join_path(quarantine_dir, "progress")):
        yield read_json_stream(spark, path, schema, files_per_batch, fields)


@contextmanager
def _running_query(writer: DataStreamWriter, checkpoint: str) -> Iterator[None]:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


def _run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    with _running_query(writer, checkpoint):
        logger.info("the stream at %s is catching up", checkpoint)


def append_exactly_once(
    stream: DataFrame, target: str, checkpoint: str, file_format: str
) -> DataFrame:
    """Append each row of a stream to a file sink exactly once, and return the sink's contents.

    Read the output with Spark, which only sees files from committed batches.
    """
    _run_to_completion(
        stream.writeStream.format(file_format).option("path", target), checkpoint
    )
    return (
        stream.sparkSession.read.schema(stream.schema).format(file_format).load(target)
    )


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID; a restart replays an unfinished batch."""
    _run_to_completion(
        stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn), checkpoint
    )
