"""Shared scratch storage and intermediate results that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.folders import resolve_hadoop_path, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_root_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_root_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
                )
            root = tempfile.mkdtemp(prefix="tablecraft-")
        if not checkpoint_dir:
            sc.setCheckpointDir(root)
    return root


def generate_unique_name(prefix: str) -> str:
    """Generate a directory, view or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under ``<shared root>/tablecraft/<application id>``."""
    app_id = spark.sparkContext.applicationId
    return join_path(
        get_shared_root(spark), "tablecraft", app_id, generate_unique_name(prefix)
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream actions do not reread its source."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet and read it back.

    This truncates lineage like :func:`cut_lineage`, but supports column pruning. The data is
    written to a new scratch directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    path = generate_scratch_path(spark, prefix)
    df.write.parquet(path, compression="zstd")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block.

    Partitions spill to executor disks, and lost partitions are recomputed from the source.
    """
    df.persist()
    try:
        df.write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()
