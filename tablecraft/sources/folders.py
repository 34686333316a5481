"""Path utilities for the session's configured file system: local, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path components onto ``root``, which may be a plain path or a URI."""
    return posixpath.join(root, *parts)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_no_overlap(spark: SparkSession, output: str, *sources: str) -> None:
    """Raise ``ValueError`` if the output path overlaps a source path.

    An overlapping output would overwrite the source or be read back as input.
    """
    output_prefix = join_path(qualify_path(spark, output), "")
    for source in sources:
        source_prefix = join_path(qualify_path(spark, source), "")
        if source_prefix.startswith(output_prefix) or output_prefix.startswith(
            source_prefix
        ):
            raise ValueError(f"the output {output} overlaps the input {source}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def _rename(spark: SparkSession, old: str, new: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, old)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def rewrite_in_place(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> None:
    """Safely replace a directory with the output of ``write``, which may read from ``path``.

    The output is staged in a sibling directory and the original is kept as
    ``<path>.<id>.original``. Nothing is deleted, and any swap interrupted in an earlier run is
    completed first.
    """
    path = qualify_path(spark, path)
    if not glob(spark, path):
        for staged_path in glob(spark, f"{path}.*.new"):
            if glob(spark, f"{staged_path.removesuffix('.new')}.original"):
                _rename(spark, staged_path, path)

    swap_prefix = f"{path}.{uuid.uuid4().hex[:16]}"
    write(f"{swap_prefix}.new")
    _rename(spark, path, f"{swap_prefix}.original")
    _rename(spark, f"{swap_prefix}.new", path)
