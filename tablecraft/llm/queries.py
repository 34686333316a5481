"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Vocabulary files are loaded from ``TOKENIZER_DIR``. Results contain
digests instead of ids and sensitive text, so that runs can be compared and shared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.decontamination import find_contamination
from tablecraft.llm.host_quality import apply_host_rules
from tablecraft.llm.lattice import load_vocabulary
from tablecraft.llm.likelihood import score_likelihood
from tablecraft.llm.line_dedup import remove_boilerplate
from tablecraft.llm.packing import pack_power_of_two
from tablecraft.llm.personal_data import ENTITY_RECOGNIZERS, sanitise
from tablecraft.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tablecraft.llm.shards import write_training_shards
from tablecraft.llm.simhash import near_duplicate_groups
from tablecraft.llm.tokens import vocabulary_path
from tablecraft.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tablecraft.sources.folders import file_size
from tablecraft.sources.scratch import generate_scratch_path
from tablecraft.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

# The end-of-document token id for packing, and the tokenizer's end-of-text id for shards.
PACKED_END_ID = 1
END_OF_TEXT_ID = 49407
TOXICITY_THRESHOLD = 0.3

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it across all cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if len(files) == 1 and file_size(spark, files[0]) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 2


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _kind_counts(kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(_filter_spans_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels of three quarters of the documents."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    )


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into power-of-two sequences of up to 2048 tokens, with ``ids`` checksums."""
    chunks = pack_power_of_two(
        docs, vocabulary_path(TOKENIZER_FILE), end_id=PACKED_END_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "ids",
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed position of each document chunk and a checksum of its token ids."""
    return packed_sequences(read_documents(spark, data_dir)).drop("ids")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, failed rules, host rejection status and ``kept`` flag."""
    evaluated_docs = apply_host_rules(read_documents(spark, data_dir), "source")
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return evaluated_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def cross_site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_boilerplate(
        read_documents(spark, data_dir), "source", count_as="n_removed"
    )
    return cleaned.select("doc_id", "text", "n_removed")


CROSS_SITE_LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, source, position, line, trim(line, E' \t\f\r' || chr(11)) AS trimmed
  FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS each(line, position)
), boilerplate AS (
  SELECT trimmed, true AS gone FROM lines WHERE trimmed <> ''
  GROUP BY trimmed HAVING count(DISTINCT source) >= 5
), cleaned AS (
  SELECT doc_id, count(gone) AS n_removed,
         coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (gone IS NULL), '') AS text
  FROM lines LEFT JOIN boilerplate USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").cast("bigint").alias("n_hits"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal data and disclosing terms, ordered by kind."""

    def format_by_kind(*kinds: str) -> Column:
        return _format_spans(
            F.concat(*(_filter_spans_by_kind([kind]) for kind in kinds))
        )

    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *_kind_counts(list(ENTITY_RECOGNIZERS)),
        F.sha2(format_by_kind(*ENTITY_RECOGNIZERS), 256).alias("base_sha256"),
        format_by_kind(*ENTITY_RECOGNIZERS, "generalised", "removed").alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def training_order_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch 0"
) -> DataFrame:
    """Write the corpus as shuffled binary shards and return the index of sequence locations."""
    index = write_training_shards(
        read_documents(spark, data_dir),
        vocabulary_path(TOKENIZER_FILE),
        output or generate_scratch_path(spark, "shards"),
        key=key,
        end_id=END_OF_TEXT_ID,
    )
    return index.withColumn("doc_ids", F.col("parts.doc_id")).drop("parts")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of credentials and other random strings, ordered by position."""
    return scan_secrets(
        read_documents(spark, data_dir), vocabulary_path(RANKS_FILE)
    ).select(
        "doc_id",
        *_kind_counts(PATTERN_KINDS),
        F.sha2(_format_spans(_filter_spans_by_kind(PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    vocabulary = load_vocabulary(vocabulary_path(PIECES_FILE))
    scores = score_likelihood(
        read_documents(spark, data_dir), vocabulary, _is_held_out(7)
    )
    return scores.withColumnRenamed("word_score", "base_score")
