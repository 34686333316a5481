"""Detect and remove benchmark contamination in a corpus.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every window of every document
is hashed and looked up, and each match is compared with the actual words to rule out hash
collisions. A benchmark that is too large for one broadcast is split into blocks, with one corpus
scan per block.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablecraft.functions.columns import column
from tablecraft.llm.frames import row_key, unique_column_name, normalize_text
from tablecraft.llm.kernels import WordBatch, apply_text_kernel, cache_per_worker
from tablecraft.llm.spans import replace_spans
from tablecraft.sources.scratch import materialize_table

# Every non-alphanumeric ASCII character is a word delimiter.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
BLOCK_BYTES = 48 << 20

_WORD = "[^" + "".join(f"\\x{byte:02x}" for byte in SEPARATORS) + "]+"
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPANS = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_FINDINGS = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS}"


def _window_hashes(words: WordBatch, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``longest`` with the hashes of all windows of that width."""
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
        encoded.indices.to_numpy()
    ]
    hashes = word_hashes
    for width in range(1, longest + 1):
        yield width, hashes
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[width:]


def _hash_full_windows(windows: list[bytes]):
    words = WordBatch(windows)
    starts = np.cumsum(words.counts) - words.counts
    full_hashes = np.zeros(len(windows), np.uint64)
    for width, hashes in _window_hashes(words, words.counts.max()):
        full_hashes[words.counts == width] = hashes[starts[words.counts == width]]
    return full_hashes.view(np.int64), words.counts


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs with each window's ``hash`` and ``width``."""
    lowercased = F.translate(
        normalize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda i: F.array_join(F.slice("words", i, window_words), " ")
    )
    return (
        items.select("item_id", F.explode(windows).alias("window"))
        .filter("window != ''")
        .distinct()
        .withColumn(
            "hashed",
            apply_text_kernel(_hash_full_windows, "hash bigint, width int", "window"),
        )
        .select("item_id", "window", "hashed.*")
    )


def _split_into_blocks(windows: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the windows into blocks with an estimated size of at most ``block_bytes``.

    A block containing a single row may exceed the limit.
    """
    row_bytes = F.octet_length("window") + F.octet_length("item_id") + 20
    num_blocks = math.ceil(
        (windows.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes
    )
    while num_blocks > 1:
        block_key = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_blocks))
        block_stats = (
            windows.groupBy(block_key).agg(F.sum(row_bytes), F.count("*")).collect()
        )
        if all(
            num_bytes <= block_bytes or num_rows == 1
            for _, num_bytes, num_rows in block_stats
        ):
            return [
                windows.filter(block_key == block_id) for block_id, _, _ in block_stats
            ]
        num_blocks += math.ceil(num_blocks / 8)
    return [windows]


class _WindowIndex:
    """A block of benchmark windows sorted by hash, with a prefilter that rejects most misses."""

    def __init__(self, block: pa.Table):
        hashes = block["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.windows = (
            block["window"].combine_chunks().take(order).cast(pa.large_binary())
        )
        self.item_ids = block["item_id_list"].combine_chunks().take(order)
        self.widths = set(pc.unique(block["width"]).to_pylist())
        bits = len(hashes).bit_length() + 5
        self.shift = 64 - bits
        self.occupied = np.zeros(1 << bits, bool)
        self.occupied[hashes >> self.shift] = True

    def occurrences(self, words: WordBatch) -> np.ndarray:
        """Return verified matches as three rows: start word, exclusive end word, window index."""
        matches = [np.empty((3, 0), np.int64)]
        for width, hashes in _window_hashes(words, max(self.widths, default=0)):
            if width in self.widths:
                starts = np.flatnonzero(
                    self.occupied[(hashes >> self.shift).view(np.int64)]
                )
                starts = starts[words.owner[starts] == words.owner[starts + width - 1]]
                matches.extend(self._verified(words, width, starts, hashes[starts]))
        return np.hstack(matches)

    def _verified(
        self, words: WordBatch, width: int, starts: np.ndarray, hashes: np.ndarray
    ):
        low, high = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        # Resolve hash collisions by checking every window with the same hash.
        while (active := low < high).any():
            starts, low, high = starts[active], low[active], high[active]
            parts = [words.values.take(starts + offset) for offset in range(width)]
            candidates = pc.binary_join_element_wise(
                *parts, pa.scalar(b" ", pa.large_binary())
            )
            is_match = pc.equal(candidates, self.windows.take(low)).to_numpy(
                zero_copy_only=False
            )
            yield np.stack([starts, starts + width, low])[:, is_match]
            low = low + 1


def _hit_spans(words: WordBatch, is_hit: np.ndarray) -> list[list[tuple]]:
    """Return each text's spans of consecutive matched words, as code point and word offsets."""
    continues_span = np.concatenate(
        [[False], is_hit[:-1] & is_hit[1:] & (np.diff(words.owner) == 0), [False]]
    )
    hits = np.flatnonzero(is_hit)
    offsets = np.cumsum(words.counts) - words.counts
    spans = [[] for _ in words.counts]
    byte_cursors = words.text_starts.copy()
    for first, last in zip(
        hits[~continues_span[hits]], hits[~continues_span[hits + 1]]
    ):
        doc_idx = words.owner[first]
        start = spans[doc_idx][-1][1] if spans[doc_idx] else 0
        start += len(words.data[byte_cursors[doc_idx] : words.starts[first]].decode())
        end = start + len(words.data[words.starts[first] : words.ends[last]].decode())
        spans[doc_idx].append(
            (start, end, first - offsets[doc_idx], last + 1 - offsets[doc_idx])
        )
        byte_cursors[doc_idx] = words.ends[last]
    return spans


def _scan_block(block: DataFrame, prior_spans: Column) -> Column:
    """Match ``text`` against a block of windows, merging in the spans found by other blocks."""
    table = (
        block.toArrow()
        .group_by(["hash", "width", "window"])
        .aggregate([("item_id", "list")])
    )
    get_index = cache_per_worker(block.sparkSession, _WindowIndex, table)

    def kernel(texts: list[bytes], prior_spans_batch: list):
        index = get_index()
        words = WordBatch(texts, SEPARATORS, lower=True)
        starts, ends, window_indices = index.occurrences(words)
        is_hit = words.covered(starts, ends)
        for offset, spans in zip(
            np.cumsum(words.counts) - words.counts, prior_spans_batch
        ):
            for span in spans or ():
                is_hit[offset + span["first_word"] : offset + span["end_word"]] = True

        item_ids = [set() for _ in texts]
        for doc_idx, window_idx in set(
            zip(words.owner[starts].tolist(), window_indices.tolist())
        ):
            item_ids[doc_idx].update(index.item_ids[window_idx].as_py())
        return (
            words.counts,
            words.total(is_hit),
            list(map(sorted, item_ids)),
            _hit_spans(words, is_hit),
        )

    return apply_text_kernel(kernel, _FINDINGS, "text", prior_spans)


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column ``name`` with each document's matches across all benchmark blocks."""
    windows = materialize_table(
        _benchmark_windows(benchmark, window_words), "benchmark_windows"
    )
    *prior_blocks, last_block = _split_into_blocks(windows, block_bytes)
    null_spans = F.lit(None).cast(_SPANS)
    if not prior_blocks:
        return docs.withColumn(name, _scan_block(last_block, null_spans))

    join_key = unique_column_name(docs, "row")
    prior_col = unique_column_name(docs, "earlier")
    hits = None
    for block in prior_blocks:
        scanned = docs.select(
            row_key().alias(join_key), _scan_block(block, null_spans).alias("found")
        )
        block_hits = materialize_table(
            scanned.filter("found.n_hit > 0"), "benchmark_hits"
        )
        hits = block_hits if hits is None else hits.union(block_hits)
    array_fields = ("spans", "item_ids")
    agg_exprs = (
        F.flatten(F.collect_set(f"found.{field}")).alias(field)
        for field in array_fields
    )
    prior_hits = hits.groupBy(join_key).agg(F.struct(*agg_exprs).alias(prior_col))

    prior_ids = F.coalesce(F.col(prior_col)["item_ids"], F.array())
    item_ids = F.sort_array(F.array_union(F.col(name)["item_ids"], prior_ids))
    return (
        docs.withColumn(join_key, row_key())
        .join(prior_hits, join_key, "left")
        .withColumn(name, _scan_block(last_block, F.col(prior_col)["spans"]))
        .select(
            *map(column, docs.columns),
            F.col(name).withField("item_ids", item_ids).alias(name),
        )
    )


def _is_contaminated(matches: Column, min_hit_percent: float) -> Column:
    return (matches["n_hit"] > 0) & (
        100 * matches["n_hit"] >= min_hit_percent * matches["n_words"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    The result has one row per input row, with the columns ``doc_id``, ``n_words``, ``n_hit``,
    ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching is case-insensitive for ASCII
    letters only. A window is ``window_words`` consecutive words of an item, or the entire item if
    it is shorter. A word counts as a hit if a matching window covers it. A document is contaminated
    if it has hits and they make up at least ``min_hit_percent`` percent of its words. ``item_ids``
    are sorted lexicographically.

    Null and empty texts in either input have no words, so they never match. A null ``item_id`` is
    reported as the empty string, and duplicate items are counted once.
    """
    texts_df = docs.select("doc_id", "text")
    matches_df = _with_benchmark_matches(
        texts_df, benchmark, "found", window_words, block_bytes
    )
    contaminated = _is_contaminated(F.col("found"), min_hit_percent)
    return matches_df.select("doc_id", "found.*", contaminated.alias("contaminated"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    block_bytes: int = BLOCK_BYTES,
    *,
    cut_spans: bool = False,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns.

    If ``cut_spans`` is set, also remove matched spans from the remaining texts. Rows with null
    text are kept.
    """
    matches_col = unique_column_name(docs, "found")
    matches_df = _with_benchmark_matches(
        docs, benchmark, matches_col, window_words, block_bytes
    )
    clean_df = matches_df.filter(~_is_contaminated(F.col(matches_col), min_hit_percent))
    if cut_spans:
        clean_text = replace_spans(
            F.make_valid_utf8("text"), F.col(matches_col)["spans"], lambda *_: F.lit("")
        )
        clean_df = clean_df.withColumn("text", clean_text)
    return clean_df.drop(matches_col)
