"""Document likelihood scoring with a unigram subword language model (Kudo, 2018).

A text's probability is marginalized over all segmentations using the forward algorithm in log
space. Pieces never cross whitespace, so the probability factorizes over words and each distinct
word's lattice is evaluated once for the whole corpus.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.frames import find_hot_keys, salted_lookup, normalize_text
from tablecraft.llm.kernels import (
    WordBatch,
    apply_text_kernel,
    cache_per_worker,
    slice_by_size,
)
from tablecraft.llm.lattice import Lattice, PieceTrie, Vocabulary
from tablecraft.sources.scratch import materialize_table

# Maximum number and byte length of the most frequent words whose scores are broadcast.
COMMON_WORDS = 200_000
COMMON_WORD_BYTES = 64

# Total pseudocount given to the vocabulary's original probabilities during adaptation.
PRIOR_PIECES = 10_000

_LATTICE_BYTES = 1 << 18
_MEASURES = ("known", "word_score", "score")


def _count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """Count each ``word`` across all texts (``uses``) and in training texts only (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                words = WordBatch(batch["text"][row_slice].to_pylist(), lower=True)
                encoded = words.values.dictionary_encode()
                codes = encoded.indices.to_numpy()
                n_distinct = len(encoded.dictionary)
                is_held_out = batch["held_out"][row_slice].to_numpy(
                    zero_copy_only=False
                )[words.owner]
                yield pa.record_batch(
                    {
                        "word": encoded.dictionary.cast(pa.string()),
                        "uses": np.bincount(codes, minlength=n_distinct),
                        "trained": np.bincount(
                            codes[~is_held_out], minlength=n_distinct
                        ),
                    }
                )

    return (
        docs.select(
            normalize_text().cast("binary").alias("text"), held_out.alias("held_out")
        )
        .mapInArrow(count_partition, "word string, uses bigint, trained bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )


def _build_lattices(
    batches: Iterator[pa.RecordBatch], get_trie: Callable[[], PieceTrie]
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["word"]), _LATTICE_BYTES):
            words = (
                batch["word"][row_slice]
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            yield batch[row_slice], Lattice(words.tolist(), get_trie())


def _expected_counts(
    word_counts: DataFrame, get_trie: Callable[[], PieceTrie], log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the training texts, collecting one row per piece."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_weights))
        for batch, lattice in _build_lattices(batches, get_trie):
            counts += lattice.expected_counts(log_weights, batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = word_counts.filter("trained > 0").mapInArrow(
        run_e_step, "piece bigint, count double"
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("count").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(log_weights))


def _score_words(
    word_counts: DataFrame, get_trie: Callable[[], PieceTrie], log_weights: np.ndarray
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lattice in _build_lattices(batches, get_trie):
            scores = lattice.log_likelihoods(log_weights) / math.log(10)
            yield batch.append_column("score", pa.array(scores))

    return word_counts.mapInArrow(
        score_partition, "word string, uses bigint, trained bigint, score double"
    )


def _sum_word_scores(
    docs: DataFrame, held_out: Column, word_scores: DataFrame, max_common_words: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out``, ``n_words`` and summed word-level metrics.

    Common words use a broadcast lookup table, so only rare words need a join.
    """
    is_short = F.octet_length("word") <= COMMON_WORD_BYTES
    # Safe to collect: there are fewer than sqrt(2 * total word count) distinct frequencies.
    histogram = (
        word_scores.filter(is_short).groupBy("uses").count().toArrow().sort_by("uses")
    )
    n_words_at_or_above = np.cumsum(histogram["count"].to_numpy()[::-1])[::-1]
    excluded_frequencies = histogram["uses"].to_numpy()[
        n_words_at_or_above > max_common_words
    ]
    is_common = is_short & (F.col("uses") > int(excluded_frequencies.max(initial=0)))
    common_scores = word_scores.filter(is_common).select("word", *_MEASURES).toArrow()
    broadcast = docs.sparkSession.sparkContext.broadcast(common_scores.combine_chunks())

    def sum_common_scores(texts: list[bytes]):
        words = WordBatch(texts, lower=True)
        values = words.values.cast(pa.string())
        indices = pc.index_in(values, broadcast.value["word"]).fill_null(-1).to_numpy()
        sums = (
            words.total(np.append(broadcast.value[name], 0.0)[indices])
            for name in _MEASURES
        )
        offsets = np.concatenate([[0], np.cumsum(words.total(indices < 0))])
        return (
            words.counts,
            *sums,
            pa.ListArray.from_arrays(offsets, values.filter(indices < 0)),
        )

    sum_fields = ", ".join(f"{name} double" for name in _MEASURES)
    result = apply_text_kernel(
        sum_common_scores, f"n_words bigint, {sum_fields}, rare array<string>"
    )
    common_sums = docs.select(
        "doc_id", held_out.alias("held_out"), result.alias("found")
    )
    # Materialize the generated row IDs so they stay stable across evaluations.
    row_id = F.monotonically_increasing_id().alias("row")
    common_sums = materialize_table(
        common_sums.select(row_id, "doc_id", "held_out", "found.*"), "common_word_sums"
    )

    rare_scores = word_scores.filter(~is_common)
    occurrences = common_sums.select("row", F.explode("rare").alias("word"))
    rare_sums = (
        salted_lookup(
            occurrences,
            rare_scores.select("word", *_MEASURES),
            "word",
            find_hot_keys(rare_scores, "word", "uses"),
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _MEASURES))
    )
    totals = (
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in _MEASURES
    )
    return common_sums.join(rare_sums, "row", "left").select(
        "doc_id", "held_out", "n_words", *totals
    )


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    adaptation_steps: int = 2,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and a word-level model.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended.
    The set of pieces is fixed. Their probabilities are adapted to the rows that are not
    ``held_out`` with ``adaptation_steps`` iterations of expectation-maximization (0 disables this).

    Output columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``word_score`` (a word-level baseline with add-one smoothing) and ``score``.
    Null or empty text contains only the end-of-text token. A null ``held_out`` value is treated as
    true, and duplicate rows are each counted. ``common_words`` limits the size of the broadcast
    lookup table and only affects performance.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(True))
    word_counts = materialize_table(_count_words(docs, held_out), "word_counts")
    n_train_docs = docs.filter(~held_out).count()
    n_train_tokens, n_distinct = word_counts.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    n_train_tokens = (n_train_tokens or 0) + n_train_docs
    smoothed_total = n_train_tokens + n_distinct + (n_train_docs > 0) + 1

    get_trie = cache_per_worker(docs.sparkSession, PieceTrie, vocabulary.pieces)
    log_weights = np.log(vocabulary.probabilities)
    prior_counts = PRIOR_PIECES * vocabulary.probabilities
    for _ in range(adaptation_steps):
        piece_counts = (
            _expected_counts(word_counts, get_trie, log_weights) + prior_counts
        )
        piece_counts[-1] += n_train_docs
        log_weights = np.log(piece_counts / piece_counts.sum())

    word_scores = materialize_table(
        _score_words(word_counts, get_trie, log_weights), "word_scores"
    ).withColumns(
        {
            "known": (F.col("trained") > 0).cast("double"),
            "word_score": F.log10((F.col("trained") + 1) / smoothed_total),
        }
    )
    return _sum_word_scores(docs, held_out, word_scores, common_words).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + int(n_train_docs > 0)).cast("bigint").alias("n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("word_score") + math.log10((n_train_docs + 1) / smoothed_total)).alias(
            "word_score"
        ),
        (F.col("score") + float(log_weights[-1]) / math.log(10)).alias("score"),
    )
