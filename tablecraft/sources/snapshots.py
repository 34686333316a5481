"""A versioned Parquet table that can be atomically overwritten with data derived from itself."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.folders import create_marker, glob, join_path
from tablecraft.sources.tables import Schema, as_struct, create_small_dataframe

# One slot each for the current version, the next one, and the previous one for in-flight reads.
NUM_VERSION_SLOTS = 3


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose versions rotate through subdirectories and are committed by a marker file.

    A write that fails before creating its marker leaves the table unchanged. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame before the first write."""
        version = self._version()
        if version == 0:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(version))

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df``, which may derive from :meth:`read`, and return the new snapshot."""
        version = self._version() + 1
        snapshot_df = df.select(*as_struct(self.schema).names)
        snapshot_df.write.mode("overwrite").parquet(self._slot(version))
        create_marker(self.spark, join_path(self.path, "versions", str(version)))
        return self.read()

    def current_folder(self) -> str:
        """Return the directory of the current version."""
        return self._slot(self._version())

    def _version(self) -> int:
        markers = glob(self.spark, join_path(self.path, "versions", "[0-9]*"))
        return max((int(posixpath.basename(marker)) for marker in markers), default=0)

    def _slot(self, version: int) -> str:
        return join_path(self.path, f"slot_{version % NUM_VERSION_SLOTS}")
