"""Utilities for running NumPy and Arrow kernels over text in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablecraft.functions.columns import ColumnOrName
from tablecraft.llm.frames import normalize_text
from tablecraft.sources.tables import as_struct

T = TypeVar("T")

# Kernels use tens of bytes of memory per input byte, so Arrow batches are sliced to this size.
SLICE_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of roughly ``target_size`` each, without splitting a row."""
    sizes = sizes.to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def apply_text_kernel(
    kernel: Callable[..., Iterable],
    schema: str,
    text: ColumnOrName = "text",
    *extra_cols: Column
) -> Column:
    """Apply ``kernel`` as an Arrow UDF and return the result as a struct column.

    The kernel receives a list of UTF-8 encoded texts, plus one list per column in ``extra_cols``.
    It must return one sequence per field of ``schema``.
    """
    return_type = as_struct(schema)
    fields = list(to_arrow_schema(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in slice_by_size(pc.binary_length(inputs[0])):
                results = kernel(*(values[row_slice].to_pylist() for values in inputs))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so Spark does not re-evaluate the UDF in every filter on its result.
    kernel_udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return kernel_udf(F.struct(normalize_text(text).cast("binary"), *extra_cols))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoization cache that holds at most ``limit`` results of a function.

    When full, it evicts the newest half of its entries, because frequent keys tend to appear early.
    """

    def __init__(self, function: Callable, limit: int):
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            for _ in range(self.limit - self.limit // 2):
                self.popitem()
        self[key] = result = self.function(key)
        return result


class WordBatch:
    """Flattened array of the words in a batch of texts, split on separator bytes.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``, and ``text_starts`` holds the
    texts' offsets. ``owner`` is each word's text index and ``counts`` is each text's word count.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = False
    ):
        joined = b" ".join([b"", *texts, b""])
        self.data = joined.lower() if lower else joined
        is_word_byte = bytes(byte not in separators for byte in range(256))
        bounds = (
            np.flatnonzero(
                np.diff(np.frombuffer(self.data.translate(is_word_byte), bool))
            )
            + 1
        )
        self.starts, self.ends = bounds[::2], bounds[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.translate(None, separators)),
        ]
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum numeric or boolean per-word values for each text."""
        sums = np.bincount(self.owner, word_values, len(self.counts))
        return sums.astype(np.float64 if word_values.dtype.kind == "f" else np.int64)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the index ranges ``[start, end)``."""
        size = len(self.values) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0
