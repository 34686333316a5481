"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any reference fingerprint (pivot). A table of distances to many pivots
therefore prunes nearly all pairs, and only the remaining candidates are compared exactly.

Tables are built per bucket. Fingerprints within Hamming distance ``d`` match on at least one of any
``d + 1`` disjoint sets of bits (bands), so they share a bucket. Oversized buckets are split
recursively on the bits that still vary within them, which bounds bucket size without missing pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablecraft.functions.columns import column
from tablecraft.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from tablecraft.llm.frames import (
    find_hot_keys,
    row_key,
    salted_lookup,
    unique_column_name,
)
from tablecraft.llm.kernels import apply_text_kernel, slice_by_size
from tablecraft.sources.scratch import materialize_table

HASH_SEED = 42
PIVOTS = np.array(
    [xxh64_intdigest(b"pivot %d" % number) for number in range(32)], np.uint64
)
MAX_BUCKET_SIZE = 1024

_ROWS_PER_SLICE = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _ROWS_PER_SLICE):
        bits = np.unpackbits(hashes[start : start + _ROWS_PER_SLICE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count every time. A
    text with fewer than ``shingle_words`` words is one shingle; one without words hashes to 0.
    """

    def kernel(texts: list[bytes]):
        return [[_fingerprint(text, shingle_words) for text in texts]]

    return apply_text_kernel(kernel, "bits bigint")["bits"]


def find_close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-bucket fingerprint pairs with a Hamming distance of at most ``max_distance``."""
    bits = fingerprints.view(np.uint64)
    pivot_distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    # Sort by bucket and distance to the first pivot, so that each fingerprint's forward scan can
    # stop once the sort keys differ by more than max_distance.
    sort_keys = buckets.astype(np.int64) * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    bits = bits[order]
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]

    matches = [np.empty((2, 0), np.uint64)]
    active = np.arange(len(bits))
    for offset in count(1):
        active = active[active + offset < len(bits)]
        active = active[sort_keys[active + offset] - sort_keys[active] <= max_distance]
        if not len(active):
            return tuple(np.hstack(matches).view(np.int64))
        lower_bounds = np.abs(
            pivot_distances[active] - pivot_distances[active + offset]
        ).max(axis=1)
        candidates = active[lower_bounds <= max_distance]
        pairs = np.stack([bits[candidates], bits[candidates + offset]])
        matches.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])


def _search_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            pc.list_value_length(batch["members"]), _ROWS_PER_SLICE
        ):
            members = batch["members"][rows]
            buckets = pc.list_parent_indices(members).to_numpy()
            yield to_star_edges(
                *find_close_pairs(members.flatten().to_numpy(), buckets, max_distance)
            )


def _partition_mask(mask: Column, num_bands: int) -> Column:
    """Split a mask's set bits round-robin into an array of ``num_bands`` disjoint masks."""
    all_bits = F.expr("transform(sequence(0, 63), shift -> shiftleft(1L, shift))")
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_band_mask)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges connecting all distinct ``fingerprint`` values within ``max_distance`` bits.

    Each bucket emits a spanning forest of its matching pairs rather than every pair.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            f"buckets of {max_bucket_size} cannot be searched to {max_distance} bits"
        )

    num_bands = max_distance + 1
    masks = (
        fingerprints.sparkSession.range(1)
        .select(_partition_mask(F.lit(-1), num_bands))
        .first()[0]
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.lit(masks).alias("masks")
    )
    searchable = []
    while True:
        band_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
        members = pending.withColumn("mask", F.explode("masks")).select(
            "fingerprint", F.xxhash64("bucket", "mask", band_value).alias("bucket")
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        oversized = bucket_stats.filter(F.col("size") > max_bucket_size)
        oversized = materialize_table(
            oversized.withColumn("masks", _partition_mask(F.col("varying"), num_bands)),
            "crowded",
        )
        if oversized.isEmpty():
            searchable.append(members)
            break
        hot_keys = find_hot_keys(oversized, "bucket", "size")
        with_masks = salted_lookup(
            members, oversized.select("bucket", "masks"), "bucket", hot_keys, "left"
        )
        with_masks = materialize_table(with_masks, "buckets")
        searchable.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")

    return (
        reduce(DataFrame.unionByName, searchable)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .mapInArrow(partial(_search_buckets, max_distance), EDGE_SCHEMA)
    )


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    rows = docs.select(
        row_key().alias("row"), fingerprint(shingle_words).alias("fingerprint")
    )
    return materialize_table(rows, "fingerprints")


def _group_fingerprints(
    rows: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each fingerprint's count (``uses``), minimum ``doc_id`` and ``row``, and group root."""
    fingerprint_stats = rows.groupBy("fingerprint").agg(
        F.count("*").alias("uses"),
        F.min("row.doc_id").alias("doc_id"),
        F.min("row").alias("row"),
    )
    fingerprints = materialize_table(fingerprint_stats, "distinct_fingerprints")
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance, max_bucket_size)
    )
    grouped = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return grouped.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``).

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected
    component is a group, identified by its minimum non-null ``doc_id``. Null and empty texts have
    fingerprint 0 and are linked like any other. ``max_bucket_size`` affects performance only.
    """
    rows = _fingerprint_rows(docs, shingle_words)
    fingerprints = materialize_table(
        _group_fingerprints(rows, max_distance, max_bucket_size).drop("row"), "grouped"
    )
    groups = fingerprints.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("size")
    )
    groups = materialize_table(groups, "groups")
    component_lookup = salted_lookup(
        fingerprints.select("fingerprint", "root"),
        groups,
        "root",
        find_hot_keys(groups, "root", "size"),
    )
    members = rows.select("row.doc_id", "fingerprint")
    labelled_docs = salted_lookup(
        members,
        component_lookup,
        "fingerprint",
        find_hot_keys(fingerprints, "fingerprint", "uses"),
    )
    return labelled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorting first. Ties are broken by the text hash
    and then by the remaining columns.
    """
    fingerprints = _group_fingerprints(
        _fingerprint_rows(docs, shingle_words), max_distance, max_bucket_size
    )
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "rank")
    canonical_keys = (
        fingerprints.groupBy("root").agg(F.min("row").alias(key_col)).select(key_col)
    )

    tiebreaker = F.to_json(
        F.struct(*(column(name) for name in docs.columns if name != "text"))
    )
    # Rank before joining so that each task shuffles only one row per key; the optimizer would push
    # a semi join below the window. Identical key types let the join reuse the window's shuffle.
    return (
        docs.withColumn(
            key_col, row_key().cast(canonical_keys.schema[key_col].dataType)
        )
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .select(*map(column, docs.columns))
    )
