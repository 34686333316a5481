from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablecraft.sources.snapshots import NUM_VERSION_SLOTS, SnapshotTable
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal


def test_self_referencing_replace_uses_bounded_storage(spark, table, folder):
    snapshot = SnapshotTable(spark, folder("t"), "id int")
    for row_id in range(5):
        snapshot.replace(snapshot.read().union(table("id int", [row_id])))
    assert_rows_equal(snapshot.read(), [(row_id,) for row_id in range(5)])
    assert len(list(Path(folder("t")).glob("slot_*"))) == NUM_VERSION_SLOTS


def test_failed_write_leaves_table_unchanged(spark, table, folder):
    snapshot = SnapshotTable(spark, folder("t"), "id int")
    snapshot.replace(table("id int", [1]))
    with pytest.raises(SPARK_EXCEPTIONS):
        snapshot.replace(
            snapshot.read().withColumn("id", F.raise_error("stop").cast("int"))
        )
    assert_rows_equal(snapshot.read(), [(1,)])
    assert_rows_equal(snapshot.replace(table("id int", [2])), [(2,)])
