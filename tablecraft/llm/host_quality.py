"""Document-level quality rules and host-level filtering.

Each host's failure rate is smoothed towards the mean across hosts, using a beta prior fitted to
the corpus. This prevents a small site from being rejected over two bad pages, while a large
site's rate is dominated by its own documents.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column
from tablecraft.llm.frames import find_hot_keys, salted_lookup
from tablecraft.llm.kernels import WordBatch, apply_text_kernel
from tablecraft.sources.scratch import materialize_table

STATISTICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "n_repeat_words bigint"
)

# Failure condition for each rule, as a SQL predicate over the document statistics.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines >= 10 AND 2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

SYMBOLS = b"#*$%&|<>"

# Minimum and maximum prior weight, as an equivalent number of documents.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """Beta prior over failure rates, parameterized by mean and weight (alpha + beta)."""

    mean: float
    weight: float


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(column(url), F.lit("HOST"))), r"^www\.", ""
    )


def _dictionary_encode(values) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _repeated_window_mask(words: WordBatch, window_size: int = 3) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    word_codes = _dictionary_encode(words.values)
    starts = np.flatnonzero(
        words.owner[: 1 - window_size] == words.owner[window_size - 1 :]
    )
    window_ids = words.owner[starts]
    for offset in range(window_size):
        window_ids = _dictionary_encode(
            window_ids * len(word_codes) + word_codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return words.covered(repeated_starts, repeated_starts + window_size)


def _compute_text_statistics(texts: list[bytes]):
    words = WordBatch(texts)
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    return (
        words.counts,
        words.total(pc.utf8_length(words.values.view(pa.large_string())).to_numpy()),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        list(map(len, lines_per_text)),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.total(_repeated_window_mask(words)),
    )


def check_documents(
    docs: DataFrame, host: ColumnOrName, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, text statistics and ``failed_rules`` (rule names).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts
    the words covered by any trigram that occurs more than once.
    """
    stats_df = docs.select(
        "doc_id",
        column(host).alias("host"),
        apply_text_kernel(_compute_text_statistics, STATISTICS_SCHEMA).alias(
            "measured"
        ),
    ).select("doc_id", "host", "measured.*")
    failed_rules = F.array(
        *(F.when(F.expr(rule), name) for name, rule in rules.items())
    )
    return stats_df.withColumn(
        "failed_rules", F.array_compact(failed_rules.cast("array<string>"))
    )


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` using the method of moments.

    Hosts are weighted equally regardless of size. The prior gets the maximum weight if sampling
    noise explains all the variance, or if there are too few hosts to estimate it.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_weight)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    weight = 1 / correlation - 1 if correlation > 0 else max_weight
    return BetaPrior(mean, min(max(weight, min_weight), max_weight))


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Return ``documents``, ``failures``, ``host_failure_rate`` and ``host_rejected`` per host.

    ``host_failure_rate`` is the smoothed rate. A host is rejected only if both its raw and smoothed
    rates exceed ``max_failure_rate``, so the prior alone cannot cause a rejection. The null host is
    excluded when fitting the prior and is never rejected.
    """
    documents = F.col("documents")
    failures = F.col("failures")
    host_counts = checked_docs.groupBy("host").agg(
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    )
    hosts = materialize_table(host_counts, "hosts")
    has_host = F.col("host").isNotNull()
    prior = fit_beta_prior(hosts.filter(has_host))
    smoothed_rate = (failures + prior.mean * prior.weight) / (documents + prior.weight)
    is_rejected = has_host & (
        F.least(smoothed_rate, failures / documents) > max_failure_rate
    )
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def apply_host_rules(
    docs: DataFrame,
    host: ColumnOrName,
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Run :func:`check_documents` and add ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A row is kept if it passes every rule and its host is not rejected. Null or empty text has zero
    counts, so it fails ``too_short``. Duplicate rows each count towards their host's totals.
    """
    checked_docs = materialize_table(check_documents(docs, host, rules), "checked")
    hosts = evaluate_hosts(checked_docs, max_failure_rate)
    joined_df = salted_lookup(
        checked_docs, hosts, "host", find_hot_keys(hosts, "host", "documents"), "left"
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined_df.select(
        *checked_docs.columns,
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        ((F.size("failed_rules") == 0) & ~is_rejected).alias("kept"),
    )
