import pickle
import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tablecraft.llm.frames import find_hot_keys, salted_lookup
from tablecraft.llm.kernels import BoundedCache, WordBatch, slice_by_size
from tablecraft.llm.spans import find_spans, replace_spans, prefix_scan, sorted_contains
from tablecraft.session import session_settings
from tests.support import assert_rows_equal


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    counts_df = skewed_df.groupBy("key").count()
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_lookup(
            skewed_df, counts_df, "key", find_hot_keys(counts_df, "key", "count")
        )
        rows = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(i, 1 if i % 2 else 4500) for i in range(9000)]
    )
    assert len({partition_id for _, count, partition_id in rows if count > 1}) >= 4


def test_slice_by_size_covers_all_rows_without_splitting_any():
    slices = slice_by_size(pa.array([4, 4, 0, 4, 50, 1, 0]), 10)
    assert list(slices) == [slice(0, 4), slice(4, 5), slice(5, 7)]
    assert list(slice_by_size(pa.array([], pa.int32()))) == []


def test_bounded_cache_respects_size_limit():
    cache = BoundedCache(str, 3)
    assert [cache[key] for key in range(10)] == list("0123456789") and len(cache) <= 3


def test_pickled_kernels_run_without_package_installed(tmp_path):
    code = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)([b'a b', b'']).counts)"
    )
    pickled_kernel = cloudpickle.dumps(WordBatch, pickle.HIGHEST_PROTOCOL)
    result = subprocess.run(
        [sys.executable, "-I", "-c", code],
        input=pickled_kernel,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"[2 0]", result.stderr


def test_prefix_sums_and_binary_search_across_array_sizes(table):
    arrays = [list(range(0, 2 * size, 2)) for size in range(20)]
    values = F.col("values")
    result_df = table("values array<int>", *zip(arrays)).select(
        prefix_scan(values, lambda acc, x: acc + x),
        F.filter(
            F.sequence(F.lit(-1), F.lit(40)), lambda item: sorted_contains(values, item)
        ),
    )
    assert_rows_equal(
        result_df,
        [([sum(array[: i + 1]) for i in range(len(array))], array) for array in arrays],
    )


def test_finds_and_replaces_spans_by_code_point_offset(table):
    texts_df = table("text string", ["\ufeff😀12\ufeffé3"], ["none"], [""], [None])
    spans = find_spans(F.col("text"), "[0-9]+")
    masked_text = replace_spans(
        F.col("text"), spans, lambda _, width: F.repeat(F.lit("#"), width)
    )
    assert_rows_equal(
        texts_df.select(spans["start"], masked_text),
        [([2, 6], "\ufeff😀##\ufeffé#"), ([], "none"), ([], ""), ([], None)],
    )
