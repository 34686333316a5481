"""Sum NumPy expressions over all rows of a DataFrame of doubles.

A kernel maps a block of rows, as a matrix, to a fixed-shape array. The arrays are summed within
each task and then by a grouped aggregation, so one array is collected regardless of task count.
Kernels should be nested functions that use only NumPy, so that they are serialized by value and
executors do not need this package installed.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[np.ndarray], np.ndarray]
SumOverRows = Callable[[Kernel], np.ndarray]


def _sum_kernel_outputs(
    df: DataFrame,
    to_blocks: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    kernel: Kernel,
) -> np.ndarray:
    def sum_partition(batches):
        total = sum(
            kernel(block)
            for batch in batches
            for block in to_blocks(batch)
            if len(block)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"position": np.arange(total.size), "part": total.ravel()}
            )

    partial_sums = df.mapInArrow(sum_partition, "position bigint, part double")
    sums = partial_sums.groupBy("position").sum("part").toArrow()
    return sums.sort_by("position").column(1).to_numpy()


def sum_over_rows(df: DataFrame, kernel: Kernel) -> np.ndarray:
    """Sum ``kernel`` over ``df`` in one scan, returning a flat array (empty for no rows)."""
    return _sum_kernel_outputs(
        df, lambda batch: [np.column_stack(batch.columns)], kernel
    )


@contextmanager
def cached_rows(df: DataFrame) -> Iterator[SumOverRows]:
    """Yield a version of :func:`sum_over_rows` backed by cached rows, for iterative fits.

    The rows are packed into matrices once and cached, so later passes need no conversion. Blocks
    lost to an executor failure are recomputed from the source.
    """
    n_columns = len(df.columns)

    def pack(batches):
        for batch in batches:
            yield pa.record_batch({"block": [np.column_stack(batch.columns).tobytes()]})

    def unpack(batch):
        return (
            np.frombuffer(blob.as_buffer()).reshape(-1, n_columns)
            for blob in batch.column(0)
        )

    blocks = df.mapInArrow(pack, "block binary").persist()
    try:
        yield lambda kernel: _sum_kernel_outputs(blocks, unpack, kernel)
    finally:
        blocks.unpersist()
