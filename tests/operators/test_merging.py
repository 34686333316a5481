import random
from pathlib import Path

import pytest

from tablecraft.operators.merging import MergedTable
from tablecraft.sources.snapshots import SnapshotTable
from tests.support import assert_rows_equal, get_file_mtimes

SCHEMA = "k int, t int"


@pytest.fixture
def merged(spark, folder):
    return MergedTable(
        SnapshotTable(spark, folder("t"), SCHEMA), ["k"], ["t"], latest=True
    )


def test_small_upsert_writes_only_changed_rows_and_is_idempotent(
    spark, table, folder, merged
):
    merged.add(merged.contest(table(SCHEMA, *((k, 5) for k in range(100)))).winners)
    before = get_file_mtimes(folder("t"))

    batch = table(SCHEMA, (1, 9), (1, 9), (2, 0), (3, 5), (None, 1))
    upserts_df, superseded_df = merged.contest(batch)
    assert_rows_equal(superseded_df, [(1, 5)])
    merged.add(upserts_df)
    after = get_file_mtimes(folder("t"))
    assert before.items() <= after.items()
    new_files = [
        path for path in after.keys() - before.keys() if Path(path).suffix == ".parquet"
    ]
    assert_rows_equal(spark.read.parquet(*new_files), [(1, 9), (None, 1)])

    merged.add(merged.contest(batch).winners)
    assert get_file_mtimes(folder("t")) == after
    assert dict(merged.read().collect()) == dict.fromkeys(range(100), 5) | {
        1: 9,
        None: 1,
    }


def test_compaction_preserves_upserts(table, folder, merged):
    rng, expected = random.Random(1), {}
    for timestamp, batch_size in enumerate([20, 3, 3, 4, 9, 9, 2]):
        batch = {key: timestamp for key in rng.sample(range(20), batch_size)}
        merged.add(merged.contest(table(SCHEMA, *batch.items())).winners)
        expected |= batch
    assert_rows_equal(merged.read(), list(expected.items()))
    assert len(list(Path(folder("t", "versions")).glob("[0-9]*"))) == 4
