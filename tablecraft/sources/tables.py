"""Helpers for Parquet tables, schemas, and small DataFrames built from local values."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft.functions.columns import quoted
from tablecraft.sources.folders import glob, join_path

logger = logging.getLogger(__name__)

Schema = StructType | str
T = TypeVar("T")

BROADCAST_BYTES = 128 * 1024 * 1024


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the raw table ``name`` under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a raw table from ``data_dir``. Passing a schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    logger.info("replaced %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_observation(
    df: DataFrame, agg_expr: Column, write_fn: Callable[[DataFrame], T]
) -> tuple[T, object]:
    """Return the result of ``write_fn(df)`` and an aggregate observed during the write.

    The first action that ``write_fn`` runs on the DataFrame must scan every row.
    """
    observation = Observation()
    result = write_fn(df.observe(observation, agg_expr.alias("measure")))
    try:
        return result, observation.get["measure"]
    except (KeyError, Py4JJavaError):
        # Spark reports no metrics for a plan node it pruned because the result must be empty.
        return result, df.agg(agg_expr).first()[0]


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    values: Collection,
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions for ``values`` with ``df``, leaving other partitions unchanged."""

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(path, file_format, "overwrite", partition_col)

    _, written_values = write_with_observation(
        df.hint("rebalance", partition_col), F.collect_set(partition_col), write
    )
    # Dynamic overwrite only replaces partitions that have rows in df, so clear the rest of values.
    for value in set(values) - set(written_values):
        if glob(
            df.sparkSession,
            partition_path := join_path(path, f"{partition_col}={value}"),
        ):
            df.drop(partition_col).limit(0).write.save(
                partition_path, file_format, "overwrite"
            )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, so it is written as one file.

    The rows are passed through Arrow, so reading them does not require a Python worker.
    """
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(1)


def from_values(
    spark: SparkSession,
    values: Iterable,
    name: str = "value",
    data_type: str = "string",
) -> DataFrame:
    """Create a single-column DataFrame from local values."""
    return create_small_dataframe(
        spark, ([value] for value in values), f"{quoted(name)} {data_type}"
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit; otherwise the join shuffles."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows serialized as JSON, a rough proxy for their in-memory size."""
    return df.selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
