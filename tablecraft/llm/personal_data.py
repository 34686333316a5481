"""Redact personal data (PII) and the terms that disclose it, using only built-in Spark functions.

Regular expressions detect the protected entities: emails, IP addresses, card and phone numbers.
Redacting them is not enough if a nearby surname or street name is unique in the corpus. Following
Sánchez and Batet ("C-sanitized", 2016), a term's disclosure risk is its pointwise mutual
information with the entity, normalised by the entity's information content::

    disclosure = log(p(entity | term) / p(entity)) / -log p(entity)

The score is 0 for an unrelated term and 1 for one that identifies the entity. Probabilities are
relative document frequencies. A term above the disclosure threshold is generalised to its prefix,
or removed if the prefix also exceeds the threshold.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.frames import find_hot_keys, salted_lookup, normalize_text
from tablecraft.llm.spans import (
    find_spans,
    span_placeholder,
    let,
    replace_spans,
    sorted_contains,
)
from tablecraft.sources.scratch import materialize_table

# Number of leading characters kept when a term is generalised.
STEM_LENGTH = 3

# Maximum number of term counts to broadcast; the rest use a regular join. Affects performance only.
_MAX_BROADCAST_TERMS = 100_000

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}+"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(F.length(_extract_digits(value)).between(13, 19), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class _EntityRecognizer(NamedTuple):
    """Rules for one entity kind: a cheap prefilter (``sign``), a full pattern and a validator."""

    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and
# avoid stack overflows on long runs of letters or digits.
ENTITY_RECOGNIZERS = {
    "email": _EntityRecognizer(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": _EntityRecognizer(
        r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": _EntityRecognizer(
        "[0-9](?:[ -]?[0-9]){12}", "[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    "phone": _EntityRecognizer(
        r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number
    ),
}


def entity_spans(text: Column) -> Column:
    """Return the protected entities as spans with ``value`` and ``kind``, ordered by start.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped.
    """

    def find_entities(kind: str, recognizer: _EntityRecognizer) -> Column:
        valid = F.filter(
            find_spans(text, recognizer.pattern),
            lambda span: recognizer.is_valid(span["value"]),
        )
        labelled = F.transform(valid, lambda span: span.withField("kind", F.lit(kind)))
        return F.when(text.rlike(recognizer.sign), labelled).otherwise(F.array())

    spans = F.sort_array(
        F.concat(
            *(
                find_entities(kind, recognizer)
                for kind, recognizer in ENTITY_RECOGNIZERS.items()
            )
        )
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def _mask_entities() -> Column:
    """Replace entities with spaces so that their contents are not extracted as terms."""
    space = F.lit(" ")
    return replace_spans(
        F.col("text"), F.col("spans"), lambda _, width: F.repeat(space, width)
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text")).alias("text_key")


def _generalise_term(term: Column) -> Column:
    """Return the term's prefix followed by ``*``, or null if the term is too short to truncate."""
    return F.when(
        F.length(term) > STEM_LENGTH, F.concat(term.substr(1, STEM_LENGTH), F.lit("*"))
    )


def _extract_terms(text: Column) -> Column:
    """Return a text's distinct lowercase terms and their generalisations."""
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    )
    return let(
        distinct_terms,
        lambda terms: F.array_union(terms, F.transform(terms, _generalise_term)),
    )


def _extract_mentions(docs_with_entities: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``entity``, with its document count as ``copies``."""

    def hash_entity(span: Column) -> Column:
        value = span["value"]
        canonical = F.when(
            span["kind"].isin("card", "phone"), _extract_digits(value)
        ).otherwise(F.lower(value))
        return F.xxhash64(span["kind"], canonical)

    return (
        docs_with_entities.select(
            _text_key(),
            F.array_distinct(F.transform("spans", hash_entity)).alias("own"),
        )
        .select("text_key", F.explode_outer("own").alias("entity"))
        .groupBy("text_key", "entity")
        .agg(F.count("*").alias("copies"))
    )


def _count_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return mentions of the entities that occur in at least ``min_texts`` distinct texts.

    ``with_entity`` is the entity's document frequency. Entities that occur in exactly the same
    texts are disclosed by the same terms, so only one representative is kept.
    """
    counts = mentions.groupBy("entity").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("text_key")).alias("texts_hash"),
    )
    entity_groups = counts.filter(F.col("texts") >= min_texts).groupBy(
        "texts_hash", "texts", "with_entity"
    )
    entities = materialize_table(
        entity_groups.agg(F.min("entity").alias("entity")).drop("texts_hash"),
        "entities",
    )
    hot_keys = find_hot_keys(entities, "entity", "texts")
    return salted_lookup(mentions, entities, "entity", hot_keys).drop("texts")


def _count_terms(annotated_docs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Expand ``bounds`` to one row per text and candidate ``term``.

    Only terms whose document frequency, ``with_term``, is below ``ceiling`` are kept.
    """
    all_terms = annotated_docs.select(
        F.explode(_extract_terms(_mask_entities())).alias("term")
    ).dropna()
    counts = materialize_table(
        all_terms.groupBy("term").agg(F.count("*").alias("with_term")), "term_counts"
    )
    frequent_terms = counts.orderBy(F.desc("with_term"), "term").limit(
        _MAX_BROADCAST_TERMS
    )

    texts = annotated_docs.filter(F.size("spans") > 0).select(
        _text_key(), _mask_entities().alias("blanked")
    )
    texts = texts.dropDuplicates(["text_key"]).join(bounds, "text_key")
    text_terms = texts.select(
        *bounds.columns, F.explode(_extract_terms(F.col("blanked"))).alias("term")
    ).dropna()
    is_rare = F.col("with_term") < F.col("ceiling")
    is_unmatched = F.isnull("with_term")
    # Frequent terms account for most rows, so filter them out before any shuffle.
    text_terms = text_terms.join(F.broadcast(frequent_terms), "term", "left").filter(
        is_rare | is_unmatched
    )
    text_terms = materialize_table(text_terms, "term_uses")
    remaining_terms = (
        text_terms.filter(is_unmatched).drop("with_term").join(counts, "term")
    )
    return text_terms.unionByName(remaining_terms).filter(is_rare).drop("ceiling")


def _find_disclosing_terms(
    annotated_docs: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Return ``copies`` and the sorted ``disclosing`` terms for each ``text_key`` with entities."""
    p_entity = F.col("with_entity") / max(annotated_docs.count(), 1)
    p_entity_given_term = F.col("together") / F.col("with_term")
    disclosure = F.try_divide(F.log(p_entity_given_term / p_entity), -F.log(p_entity))
    is_unsafe = (F.col("texts") >= min_texts) & (disclosure > max_disclosure)
    # A term with at least this document frequency is safe even if it occurs in every document that
    # contains the entity. Add 1 so that rounding errors cannot prune a candidate.
    frequency_bound = F.col("with_entity") * F.pow(p_entity, max_disclosure - 1) + 1

    mentions = materialize_table(
        _extract_mentions(annotated_docs.filter(F.size("spans") > 0)), "mentions"
    )
    entities = materialize_table(
        _count_entities(mentions, min_texts), "counted_entities"
    )
    bounds = entities.groupBy("text_key", "copies").agg(
        F.min("with_entity").alias("with_rarest"),
        F.max(frequency_bound).alias("ceiling"),
    )
    terms = materialize_table(_count_terms(annotated_docs, bounds), "counted_terms")

    # A term unique to one text scores highest against that text's rarest entity, so skip the rest.
    is_single_text = F.col("with_term") == F.col("copies")
    single_text_terms = terms.filter(is_single_text).withColumns(
        {
            "with_entity": F.col("with_rarest"),
            "together": F.col("copies"),
            "texts": F.lit(1),
        }
    )

    cooccurrences = terms.filter(~is_single_text).join(entities, ["text_key", "copies"])
    pair = F.struct("entity", "term", "with_entity", "with_term").alias("pair")
    cooccurrences = cooccurrences.filter(F.col("with_term") < frequency_bound).select(
        "text_key", "copies", pair
    )
    cooccurrences = materialize_table(cooccurrences, "neighbours")
    pair_counts = cooccurrences.groupBy("pair").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("together")
    )
    pair_counts = materialize_table(pair_counts, "pairs")
    unsafe_pairs = pair_counts.select("*", "pair.*").filter(is_unsafe)
    multi_text_terms = salted_lookup(
        cooccurrences, unsafe_pairs, "pair", find_hot_keys(pair_counts, "pair", "texts")
    )

    return (
        mentions.select("text_key", "copies", F.lit(None).alias("term"))
        .union(single_text_terms.filter(is_unsafe).select("text_key", "copies", "term"))
        .union(multi_text_terms.select("text_key", "copies", "term"))
        .groupBy("text_key", "copies")
        .agg(F.sort_array(F.collect_set("term")).alias("disclosing"))
    )


def _term_spans() -> Column:
    """Return a ``generalised`` or ``removed`` span for each occurrence of a ``disclosing`` term."""

    def classify_span(span: Column) -> Column:
        generalised = _generalise_term(F.lower(span["value"]))
        is_safe = generalised.isNotNull() & ~sorted_contains(
            F.col("disclosing"), generalised
        )
        return span.withField(
            "kind", F.when(is_safe, "generalised").otherwise("removed")
        )

    def is_disclosing(span: Column) -> Column:
        return let(
            F.lower(span["value"]),
            lambda term: sorted_contains(F.col("disclosing"), term),
        )

    all_spans = let(
        _mask_entities(), lambda masked_text: find_spans(masked_text, _TERM)
    )
    disclosing_spans = F.transform(F.filter(all_spans, is_disclosing), classify_span)
    return F.when(F.size("disclosing") > 0, disclosing_spans).otherwise(F.array())


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, min_texts: int = 1
) -> DataFrame:
    """Return each row's ``doc_id``, redacted ``spans`` ordered by start, and ``sanitised`` text.

    A span's ``kind`` is a key of ``ENTITY_RECOGNIZERS``, ``generalised`` or ``removed``. A term
    co-occurs with an entity if it appears anywhere in the same text. If they co-occur in at least
    ``min_texts`` distinct texts and the disclosure exceeds ``max_disclosure``, the term is redacted
    throughout those texts. Exact duplicates count as separate documents but as one text. Most
    people are mentioned only once, so ``min_texts`` defaults to 1; raising it reduces false
    positives on rare words.

    Texts without entities are unchanged, and null texts become empty strings. An entity present in
    every document has zero information content, so no term discloses it.
    """
    texts = docs.select("doc_id", normalize_text().alias("text"))
    annotated_docs = texts.withColumn("spans", entity_spans(F.col("text")))
    terms = materialize_table(
        _find_disclosing_terms(annotated_docs, max_disclosure, min_texts),
        "disclosing_terms",
    )

    # Only texts with entities are shuffled.
    has_entities = F.size("spans") > 0
    keyed_docs = annotated_docs.filter(has_entities).select("*", _text_key())
    pii_docs = salted_lookup(
        keyed_docs, terms, "text_key", find_hot_keys(terms, "text_key", "copies")
    )
    pii_docs = pii_docs.withColumn(
        "spans", F.sort_array(F.concat("spans", _term_spans()))
    )

    def get_replacement(span: Column, _: Column) -> Column:
        is_generalised = span["kind"] == "generalised"
        return F.when(is_generalised, _generalise_term(span["value"])).otherwise(
            span_placeholder(span)
        )

    redacted_docs = pii_docs.select(
        "doc_id",
        F.transform("spans", lambda span: span.dropFields("value")).alias("spans"),
        replace_spans(F.col("text"), F.col("spans"), get_replacement).alias(
            "sanitised"
        ),
    )
    return redacted_docs.union(
        annotated_docs.filter(~has_entities).select("doc_id", F.array(), "text")
    )
