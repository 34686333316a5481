"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks according to the binary representation of its length, and each
chunk becomes one sequence. Sequences are bucketed by length and each batch is drawn from a single
bucket, so no padding is needed and no sequence spans multiple documents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.spans import let
from tablecraft.llm.tokens import (
    compute_group_offsets,
    min_id_bytes,
    tokenize,
    widen_ids,
)
from tablecraft.sources.scratch import materialize_table


def _power_of_two_chunks(max_length: int):
    """Return a document's chunks as an array of ``(start, length)`` structs, longest first.

    Chunks of ``max_length`` are followed by one chunk per set bit of the remaining length.
    """
    n_tokens = F.col("n_tokens")

    def make_chunk(start, length):
        return F.struct(start.alias("start"), length.cast("bigint").alias("length"))

    starts = F.sequence(F.lit(0), n_tokens, F.lit(max_length))
    full_chunk_starts = F.filter(starts, lambda start: start + max_length <= n_tokens)
    powers = F.lit(
        [max_length >> shift for shift in range(1, max_length.bit_length() + 1)]
    )
    set_bits = F.filter(powers, lambda power: n_tokens.bitwiseAND(power) != 0)
    return F.concat(
        F.transform(
            full_chunk_starts, lambda start: make_chunk(start, F.lit(max_length))
        ),
        F.transform(
            set_bits, lambda power: make_chunk(n_tokens - n_tokens % (2 * power), power)
        ),
    )


def pack_power_of_two(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Split documents into power-of-two-length sequences, with each token in exactly one row.

    Output columns: ``sequence_id``, ``length``, ``doc_id``, ``start`` (token offset within the
    document), ``doc_tokens`` and ``ids`` (unsigned little-endian 32-bit integers). Sequence IDs are
    contiguous from 0, ordered by ascending length and then by hash, so an ID range within a bucket
    is a batch of equal-length sequences from unrelated documents.

    Null or empty text produces one sequence containing only ``end_id``. Duplicate rows are each
    packed separately, and a null ``doc_id`` stays null.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    # Token IDs dominate storage and shuffle size, so encode them in as few bytes as possible.
    id_bytes = min_id_bytes(tokenizer_path, end_id)
    tokenized_docs = materialize_table(
        tokenize(docs, tokenizer_path, end_id, id_bytes), "tokens"
    )
    chunks = _power_of_two_chunks(max_length)
    group_cols = ["length", "lane"]
    offsets = compute_group_offsets(
        tokenized_docs.select("lane", F.inline(chunks)), group_cols
    )

    def attach_ids(ids):
        def slice_ids(chunk):
            return F.substring(
                ids, id_bytes * chunk["start"] + 1, id_bytes * chunk["length"]
            )

        return F.transform(
            chunks, lambda chunk: chunk.withField("ids", slice_ids(chunk))
        )

    sequences = tokenized_docs.select(
        "row", "lane", "n_tokens", F.inline(let(F.col("ids"), attach_ids))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.hash("row"), "row", "start")
    )
    return (
        sequences.withColumn("serial", row_number)
        .join(offsets, group_cols)
        .select(
            (F.col("group_start") + F.col("serial") - 1).alias("sequence_id"),
            "length",
            "row.doc_id",
            "start",
            F.col("n_tokens").alias("doc_tokens"),
            widen_ids(F.col("ids"), id_bytes).alias("ids"),
        )
    )
