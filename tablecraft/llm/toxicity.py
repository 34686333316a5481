"""Toxicity scoring with a learned lexicon and fuzzy matching for misspellings.

Each word is matched against the lexicon's automaton. A hit's weight decays with edit distance and
is adjusted for context: quotation, reported speech or direct address. A document's severity is that
of its worst passage, and is calibrated to a probability using labelled examples.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.frames import normalize_text
from tablecraft.llm.kernels import BoundedCache, apply_text_kernel, cache_per_worker
from tablecraft.llm.lexicon import FuzzyLexicon
from tablecraft.sources.scratch import materialize_table

# Window sizes in words: the context on each side of a hit, and the total length of a passage.
CONTEXT_WORDS = 6
PASSAGE_WORDS = 300
# Added to the passage length so that a single weak hit does not flag a short text.
SMOOTHING_WORDS = 30

# Multipliers on a hit's weight: one applied per edit, and one for each type of context.
PER_EDIT = 0.7
QUOTED = 0.25
REPORTED = 0.3
AIMED = 1.5

# A term may be a stem of one of these lengths followed by a ``*`` wildcard matching any suffix.
STEM_LENGTHS = range(4, 9)

# Words that signal reported speech or discussion of a word, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """said says wrote writes called calls shouted quoted quotes quote word words term slur insult
    sagte schrieb nannte zitiert wort begriff beleidigung dit écrit traité cité mot terme insulte
    dijo escribió llamó citó palabra término insulto""".split()
)
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein deine seid tu toi vous tú eres usted sois".split()
)

_WORD = re.compile(r"[^\W_]+")
_SQL_WORD = r"[\p{L}\p{N}]+"
_QUOTATION = re.compile(
    r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“\n]{1,400}“|«[^»\n]{1,400}»|^>.*',
    re.MULTILINE,
)
_WORD_CACHE_SIZE = 300_000
_SCAN_RESULT_SCHEMA = (
    "severity double, "
    "hits array<struct<start: int, end: int, term: string, edits: int, context: double>>"
)

# Pseudo-count that shrinks a word's toxic rate towards the base rate.
_PRIOR_EXAMPLES = 2
# Minimum log-likelihood ratio of a term's observed toxic rate against the base rate.
_MIN_LOG_RATIO = 6
# Each toxic example contributes at most this many terms, and none much rarer than its top term.
_TERMS_PER_EXAMPLE = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase terms with weights from 0 to 1, and a logistic calibration of severity.

    ``ordinary`` is an allowlist of legitimate words that fuzzy-match a term, and of prefixes
    (ending in ``*``) that fuzzy-match a stem.
    """

    terms: Mapping[str, float]
    ordinary: frozenset[str] = frozenset()
    intercept: float = -5.0
    slope: float = 70.0

    def probability(self, severity: Column) -> Column:
        return 1 / (1 + F.exp(-(self.intercept + self.slope * severity)))


class _ToxicityScanner:
    def __init__(self, terms: dict[str, float], ordinary: frozenset[str]):
        self.terms, self.ordinary = terms, ordinary
        self.lexicon = FuzzyLexicon(terms)
        self.matches = BoundedCache(self._match, _WORD_CACHE_SIZE)

    def _match(self, word: str) -> tuple[int, str] | None:
        word = word.lower()
        if word in self.ordinary:
            return None
        match = self.lexicon.closest(word)
        if match and self.lexicon.misspelled_stem(word) in self.ordinary:
            return self.lexicon.closest(word, exact_stems=True)
        return match

    def scan(self, text: str) -> tuple[float, list[tuple]]:
        """Return the severity (square root of the worst passage's weight per word) and the hits."""
        words = _WORD.findall(text)
        matches = list(map(self.matches.__getitem__, words))
        if not any(matches):
            return 0.0, []

        hit_spans = [
            (i, word.span())
            for i, word in enumerate(_WORD.finditer(text))
            if matches[i]
        ]
        hits, weights = [], [0.0]
        for (i, span), context in zip(
            hit_spans, _context_scores(text, words, hit_spans)
        ):
            edits, term = matches[i]
            hits.append((*span, term, edits, context))
            weights.append(self.terms[term] * PER_EDIT**edits * context)

        indices = np.array([i for i, _ in hit_spans])
        cumsum = np.cumsum(weights)
        max_weight = (
            cumsum[np.searchsorted(indices, indices + PASSAGE_WORDS)] - cumsum[:-1]
        ).max()
        return (
            math.sqrt(max_weight / (min(len(words), PASSAGE_WORDS) + SMOOTHING_WORDS)),
            hits,
        )


def _context_scores(
    text: str, words: list[str], hit_spans: list[tuple]
) -> Iterator[float]:
    """Yield a multiplier per hit: below 1 if quoted or reported, above 1 for direct abuse."""
    quote_offsets = [
        offset for quote in _QUOTATION.finditer(text) for offset in quote.span()
    ]
    for i, (start, _) in hit_spans:
        window = set(
            map(str.lower, words[max(i - CONTEXT_WORDS, 0) : i + CONTEXT_WORDS + 1])
        )
        score = QUOTED if bisect_right(quote_offsets, start) % 2 else 1.0
        if window & REPORTING_WORDS:
            score *= REPORTED
        yield AIMED if score == 1 and window & SECOND_PERSON_WORDS else score


def _scan_texts(spark: SparkSession, model: ToxicityModel) -> Column:
    get_scanner = cache_per_worker(
        spark, _ToxicityScanner, dict(model.terms), model.ordinary
    )

    def kernel(texts: list[bytes]):
        return zip(*map(get_scanner().scan, map(bytes.decode, texts)))

    return apply_text_kernel(kernel, _SCAN_RESULT_SCHEMA)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Hash-sample up to ``max_examples`` documents; return each distinct ``text`` and its label."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    # Downsample first so the single task applying the limit reads little more than it needs.
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples
    )
    sample = downsampled.orderBy(sample_key, "doc_id", "toxic").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labelled.groupBy(normalize_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _distinct_words() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_SQL_WORD), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _find_discriminative_words(counts: DataFrame, base_rate: float) -> DataFrame:
    """Map each ``word`` to a ``term`` (itself or a stem) found mostly in toxic examples, if any.

    Stems pool the counts of inflected forms that are individually too rare to be significant.
    """
    word = F.col("word")
    toxic = F.col("toxic")
    total = F.col("seen")
    lengths = F.filter(
        F.lit(list(STEM_LENGTHS)), lambda length: length <= F.length(word)
    )
    stems = F.transform(
        lengths, lambda length: F.concat(F.left(word, length), F.lit("*"))
    )
    forms = counts.withColumn("term", F.explode(F.array_append(stems, word)))
    pooled = forms.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(total).alias("seen")
    )

    weight = (toxic + _PRIOR_EXAMPLES * base_rate) / (total + _PRIOR_EXAMPLES)
    classes = ((toxic, base_rate), (total - toxic, 1 - base_rate))
    log_ratio = sum(
        F.zeroifnull(count * F.log(count / total / prior)) for count, prior in classes
    )
    selected = pooled.filter(
        (toxic / total > (1 + base_rate) / 2) & (log_ratio >= _MIN_LOG_RATIO)
    )
    # Prefer the whole word if it is discriminative itself, as a stem would match other words too.
    is_whole = (F.col("term") == word).alias("is_whole")
    best = F.max(F.struct(is_whole, weight.alias("weight"), "term", "seen")).alias(
        "best"
    )
    candidates = forms.filter(toxic > 0).select("word", "term").join(selected, "term")
    return candidates.groupBy("word").agg(best).select("word", "best.*")


def _learn_terms(
    examples: DataFrame, counts: DataFrame, max_terms: int
) -> dict[str, float]:
    """Learn weights for discriminative terms that rank near the top in at least one toxic example.

    This drops the many words that occur only incidentally in a toxic text and its near-duplicates.
    """
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    hits = examples.filter("toxic").select(F.xxhash64("text").alias("example"), "text")
    hits = hits.select("example", _distinct_words()).join(
        _find_discriminative_words(counts, base_rate), "word"
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("weight"), "term")
    is_top_term = (F.dense_rank().over(rank_window) <= _TERMS_PER_EXAMPLE) & (
        _TERMS_PER_EXAMPLE * F.col("seen") >= F.first("seen").over(rank_window)
    )
    terms = (
        hits.withColumn("vouched", is_top_term)
        .filter("vouched")
        .select("term", "weight")
    )
    learned = (
        terms.distinct()
        .orderBy(F.desc("weight"), "term")
        .limit(max_terms + 1)
        .collect()
    )
    if len(learned) > max_terms:
        raise ValueError(
            f"the labels teach more than {max_terms} terms; raise max_terms"
        )
    return dict(learned)


def _learn_allowlist(counts: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Find words that the lexicon matches as variants of a term but occur mostly in clean texts.

    Counts are also pooled across words with the same misspelled stem, to cover unseen suffixes.
    """
    words = counts.withColumnRenamed("word", "text")
    scanned = words.withColumn("found", _scan_texts(counts.sparkSession, model))
    variants = scanned.filter("get(found.hits, 0).term != text").select(
        "text", "seen", "toxic"
    )
    lexicon = FuzzyLexicon(model.terms)
    clean_margins = Counter()
    for word, total, toxic in variants.collect():
        for form in filter(None, (word, lexicon.misspelled_stem(word))):
            clean_margins[form] += total - 2 * toxic
    return frozenset(form for form, margin in clean_margins.items() if margin > 0)


def _calibrate(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the logistic calibration, weakly regularized towards the model's current parameters."""
    severity = F.round(_scan_texts(examples.sparkSession, model)["severity"], 3).alias(
        "severity"
    )
    # Severity is bounded and rounded, so at most a few thousand bins are collected.
    histogram = (
        examples.select(severity, "toxic")
        .groupBy("severity", "toxic")
        .count()
        .collect()
    )
    severities, toxic, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(severities), severities])
    prior = np.array([model.intercept, model.slope])
    penalty = 1 / (0.2 * prior) ** 2

    def loss(beta: np.ndarray) -> float:
        logit = design @ beta
        return (
            counts @ (np.logaddexp(0, logit) - toxic * logit)
            + penalty @ (beta - prior) ** 2 / 2
        )

    beta, step = prior, prior
    while np.abs(step).max() > 1e-8:
        fitted = (1 + np.tanh(design @ beta / 2)) / 2
        gradient = design.T @ (counts * (fitted - toxic)) + penalty * (beta - prior)
        hessian = (design.T * (counts * fitted * (1 - fitted))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(beta - step) > loss(beta):
            step = step / 2
        beta = beta - step
    return replace(model, intercept=float(beta[0]), slope=float(beta[1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    max_examples: int = 100_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, which has ``doc_id`` and ``toxic`` columns.

    At most ``max_examples`` labelled documents are used. The model contains ``known_terms``, the
    learned terms, and an allowlist of legitimate words in the examples that fuzzy-match a term.
    Null labels are ignored. Texts are deduplicated and count as toxic if any duplicate is. No terms
    are learned unless both classes are present.

    A term is learned if it is among the four highest-weighted terms of some toxic example, and at
    least a quarter as frequent as that example's top term. Insults that only co-occur with much
    more frequent ones should therefore be passed in ``known_terms``. Raises ``ValueError`` if more
    than ``max_terms`` terms are learned.
    """
    examples = materialize_table(
        _sample_examples(docs, labels, max_examples), "examples"
    )
    counts = (
        examples.select("toxic", _distinct_words())
        .groupBy("word")
        .agg(F.count("*").alias("seen"), F.count_if("toxic").alias("toxic"))
    )
    counts = materialize_table(counts, "example_words")
    model = ToxicityModel(
        {**_learn_terms(examples, counts, max_terms), **(known_terms or {})}
    )
    model = replace(model, ordinary=_learn_allowlist(counts, model))
    return _calibrate(examples, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 based only on its text, and ``hits``.

    A hit is a span with the matched ``term``, its edit distance ``edits`` and its ``context``
    multiplier. A null or empty text has no hits and scores the same as any other text without hits.
    """
    scanned = docs.select(
        "doc_id", _scan_texts(docs.sparkSession, model).alias("found")
    )
    score = model.probability(F.col("found.severity"))
    return scanned.select("doc_id", score.alias("score"), "found.hits")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below ``threshold``, with all their columns. Requires no shuffle."""
    severity = _scan_texts(docs.sparkSession, model)["severity"]
    return docs.filter(model.probability(severity) < threshold)
