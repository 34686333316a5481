"""Write and read token ids as binary shards, pre-shuffled into training order.

A keyed permutation assigns each sequence a slot, its position in training order. Shard ``k`` stores
the ``k``-th range of slots as fixed-size records, so a trainer can read sequentially and resume
from just a slot number.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.spans import let
from tablecraft.llm.tokens import compute_group_offsets, min_id_bytes, tokenize
from tablecraft.session import session_settings
from tablecraft.sources.folders import qualify_path, join_path
from tablecraft.sources.scratch import materialize_table

MANIFEST = "manifest.json"
INDEX_SCHEMA = (
    "slot bigint, shard int, byte_offset bigint, sequence_id bigint, n_tokens bigint, "
    "parts array<struct<doc_id: bigint, start: bigint, length: bigint>>, crc32 bigint"
)

# Without this, shuffle files from every pass would stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate a slot. Stored as the manifest."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    pad_id: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def feistel_slots(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` to slots using a keyed permutation of ``range(size)``.

    A Feistel network operates on the smallest even bit width that covers the range. Out-of-range
    results are permuted again until they are in range (cycle walking), which takes fewer than four
    iterations on average and keeps the mapping bijective.
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    slots = indices.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (_splitmix64_mix(right + subkey) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def _concatenate_and_chunk(tokens: DataFrame, length: int, id_bytes: int) -> DataFrame:
    """Concatenate each lane's documents and split into numbered sequences of ``length`` tokens."""
    lane_window = (
        Window.partitionBy("lane")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offset = F.col("before")
    n_tokens = F.col("n_tokens")

    def build_fragment(ids, sequence_index):
        start = F.greatest(sequence_index * length - doc_offset, F.lit(0))
        size = F.least((sequence_index + 1) * length - doc_offset, n_tokens) - start
        doc_id = F.col("row.doc_id").cast("bigint")
        part = F.struct(
            doc_id.alias("doc_id"), start.alias("start"), size.alias("length")
        )
        token_ids = F.substring(ids, start * id_bytes + 1, size * id_bytes)
        return F.struct(
            sequence_index.alias("serial"), part.alias("part"), token_ids.alias("ids")
        )

    sequence_indices = F.sequence(
        F.floor(doc_offset / length), F.floor((doc_offset + n_tokens - 1) / length)
    )
    fragments = let(
        F.col("ids"),
        lambda ids: F.transform(sequence_indices, lambda i: build_fragment(ids, i)),
    )
    return (
        tokens.withColumn("before", F.sum(n_tokens).over(lane_window) - n_tokens)
        .select("lane", "before", F.inline(fragments))
        .groupBy("lane", "serial")
        .agg(
            F.sum("part.length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("before", "part", "ids"))).alias(
                "fragments"
            ),
        )
        .select(
            "lane",
            "serial",
            "n_tokens",
            F.col("fragments.part").alias("parts"),
            F.aggregate(
                "fragments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _assign_slots(sequences: DataFrame, layout: ShardLayout, key: str) -> DataFrame:
    @F.arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(feistel_slots(sequence_ids.to_numpy(), layout.sequences, key))

    numbered = sequences.join(
        compute_group_offsets(sequences, ["lane"]), "lane"
    ).withColumn("sequence_id", F.col("group_start") + F.col("serial"))
    return numbered.withColumn(
        "slot", compute_slots.asNondeterministic()("sequence_id")
    ).selectExpr(
        "slot",
        f"int(slot div {layout.sequences_per_shard}) AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "sequence_id",
        "n_tokens",
        "parts",
        "ids",
    )


def _write_shard_range(
    sequences_with_slots: DataFrame, path: str, layout: ShardLayout, shards: range
) -> DataFrame:
    """Return the index rows for ``shards``. Evaluating them writes the shards, one per task."""
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.sequence_length

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        file_system, folder = _resolve_filesystem(path)
        shard_path = _shard_file(folder, first_batch["shard"][0].as_py())
        # Retries are idempotent: each attempt writes the same bytes to a temporary file, which is
        # renamed only once complete.
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for batch in chain([first_batch], batches):
                checksums = []
                for ids in map(pa.BinaryScalar.as_py, batch["ids"]):
                    record = ids + padding[len(ids) :]
                    file.write(record)
                    checksums.append(zlib.crc32(record))
                yield batch.drop_columns("ids").append_column(
                    "crc32", pa.array(checksums)
                )
        file_system.move(temp_path, shard_path)

    return (
        sequences_with_slots.filter(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), F.col("shard") - shards[0])
        .sortWithinPartitions("slot")
        .mapInArrow(write_shard, INDEX_SCHEMA)
    )


def write_training_shards(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    *,
    key: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    passes: int = 3,
) -> DataFrame:
    """Tokenize documents, write them as shuffled shards to a new folder, and return the index.

    ``path`` must be on storage shared by all executors and supported by ``pyarrow.fs``. Documents
    are terminated with ``end_id``, concatenated and split into sequences. Only the last sequence
    of each lane can be short, and it is padded with ``end_id``. Output is byte-identical for the
    same corpus and ``key``. Shards are written in ``passes`` batches, which reduces executor shuffle
    storage by that factor. The manifest is written last, so a folder without one is incomplete.
    Each task writes one shard, so increase ``sequences_per_shard`` for multi-terabyte corpora.

    The index, also stored under ``index``, has one row per sequence: ``slot``, ``shard``,
    ``byte_offset``, ``sequence_id`` (its position before the permutation), ``n_tokens`` excluding
    padding, the document ``parts`` it contains, and the ``crc32`` of its record.

    A null or empty text contributes only ``end_id``, and rows are not deduplicated. An empty corpus
    produces a manifest and no shards.
    """
    spark = docs.sparkSession
    path = qualify_path(spark, path)
    file_system, folder = _resolve_filesystem(path)
    if file_system.get_file_info(FileSelector(folder, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty")
    index_path = join_path(path, "index")
    file_system.create_dir(join_path(folder, "index"))

    id_bytes = min_id_bytes(tokenizer_path, end_id)
    tokens = tokenize(docs, tokenizer_path, end_id, id_bytes)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        sequences = materialize_table(
            _concatenate_and_chunk(tokens, sequence_length, id_bytes), "sequences"
        )
        layout = ShardLayout(
            sequences.count(), sequence_length, sequences_per_shard, id_bytes, end_id
        )
        sequences_with_slots = _assign_slots(sequences, layout, key)
        shards = range(layout.shards)
        shards_per_pass = max(math.ceil(layout.shards / passes), 1)
        for start in shards[::shards_per_pass]:
            index_rows = _write_shard_range(
                sequences_with_slots,
                path,
                layout,
                shards[start : start + shards_per_pass],
            )
            index_rows.write.mode("append").parquet(index_path)

    with file_system.open_output_stream(join_path(folder, MANIFEST)) as file:
        file.write(json.dumps(asdict(layout)).encode())
    return spark.read.schema(INDEX_SCHEMA).parquet(index_path)


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order, starting at ``first_slot``.

    ``path`` must be an absolute path or a URI. No Spark session is required.
    """
    file_system, folder = _resolve_filesystem(path)
    with file_system.open_input_stream(join_path(folder, MANIFEST)) as file:
        layout = ShardLayout(**json.loads(file.read()))

    first_shard, record_offset = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with file_system.open_input_file(_shard_file(folder, shard)) as file:
            file.seek(record_offset * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, f"<u{layout.id_bytes}")
