"""A merge-on-read table with one row per key, where each batch upserts only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import column
from tablecraft.operators.ordering import first_per_key, merge_first_per_key
from tablecraft.sources.folders import glob, join_path
from tablecraft.sources.scratch import cut_lineage
from tablecraft.sources.snapshots import SnapshotTable
from tablecraft.sources.tables import (
    broadcast_if_small,
    estimate_size_bytes,
    create_small_dataframe,
)

# Compact the change log into the base snapshot once it exceeds this fraction of the base rows.
# This keeps write amplification to a few rows per changed row, regardless of table size.
COMPACTION_THRESHOLD = 0.25


class MergeChanges(NamedTuple):
    """The batch rows to upsert (``winners``) and the existing rows they replace (``losers``)."""

    winners: DataFrame
    losers: DataFrame


@dataclass(frozen=True)
class MergedTable:
    """A base snapshot and change log that hold the :func:`first_per_key` of all rows ever added.

    Adding rows is idempotent, so an interrupted write can safely be retried.
    """

    base: SnapshotTable
    keys: Sequence[str]
    order: Sequence[str]
    latest: bool = False

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        if not glob(self.base.spark, self._log()):
            return self.base.read()
        base_df = self.base.read()
        changes_df = self._changes()
        return merge_first_per_key(
            base_df, changes_df, self.keys, self.order, latest=self.latest
        )

    def contest(self, batch_df: DataFrame) -> MergeChanges:
        """Compare a batch with the stored rows for its keys and return the changes. Read-only."""
        stored_df = self.base.read().unionByName(self._changes())
        incoming_df = cut_lineage(
            self._first(batch_df.select(*map(column, stored_df.columns)))
        )
        # Wrap the keys in a struct to make the join null-safe.
        key = F.struct(*map(column, self.keys))
        keys_df = incoming_df.select(key.alias("_keys"))
        keys_df = broadcast_if_small(keys_df, estimate_size_bytes(keys_df))
        old_df = cut_lineage(
            self._first(stored_df.join(keys_df, key == F.col("_keys"), "left_semi"))
        )
        merged_df = self._first(old_df.unionByName(incoming_df))
        return MergeChanges(
            cut_lineage(merged_df.subtract(old_df)), old_df.subtract(merged_df)
        )

    def add(self, upserts_df: DataFrame) -> None:
        """Write the upserts returned by :meth:`contest`, compacting the table if needed."""
        base_df = self.base.read()
        changes_df = self._changes()
        n_upserts = upserts_df.count()
        if (
            n_upserts
            and n_upserts + changes_df.count() > COMPACTION_THRESHOLD * base_df.count()
        ):
            self.base.replace(
                self._first(base_df.unionByName(changes_df).unionByName(upserts_df))
            )
        elif n_upserts:
            upserts_df.hint("rebalance").write.mode("append").parquet(self._log())

    def _first(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, self.order, latest=self.latest)

    def _log(self) -> str:
        """Return the change log path.

        The log is hidden inside the current base version, so a new version starts with no changes.
        """
        return join_path(self.base.current_folder(), "_changes", "rows")

    def _changes(self) -> DataFrame:
        spark, schema = self.base.spark, self.base.schema
        if not glob(spark, self._log()):
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(self._log())
