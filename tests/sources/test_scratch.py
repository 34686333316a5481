from unittest.mock import Mock

import pytest

from tablecraft.sources import scratch
from tablecraft.sources.tables import write_parquet
from tests.support import assert_rows_equal


def session_stub(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = session_stub("yarn", "hdfs:///shared")
    assert scratch.get_shared_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(session_stub(master))


def test_checkpoint_is_unaffected_by_source_overwrite(spark, table, folder):
    checkpointed_df = scratch.cut_lineage(
        write_parquet(table("id int", [1], [None]), folder("t"))
    )
    write_parquet(table("id int", [2]), folder("t"))
    assert_rows_equal(checkpointed_df, [(1,), (None,)])
    assert scratch.generate_scratch_path(spark, "step").startswith(
        scratch.get_shared_root(spark)
    )


def test_cached_unpersists_on_exception(table):
    with pytest.raises(KeyError), scratch.cached(table("id int", [1])) as df:
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk
