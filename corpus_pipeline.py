"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.cli import build_parser, main
from tablecraft.llm.decontamination import decontaminate
from tablecraft.llm.line_dedup import remove_boilerplate
from tablecraft.llm.queries import (
    TOXICITY_THRESHOLD,
    packed_sequences,
    read_documents,
    toxicity_model,
)
from tablecraft.llm.simhash import drop_near_duplicates
from tablecraft.llm.toxicity import drop_toxic
from tablecraft.sources.folders import glob, join_path
from tablecraft.sources.scratch import generate_scratch_path, generate_unique_name
from tablecraft.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored as non-toxic."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir), TOXICITY_THRESHOLD)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` if present. Keeps all rows.

    One occurrence of each line is retained. Otherwise a widely copied article would be removed
    entirely before near-deduplication could keep one copy of it.
    """
    cleaned_df = remove_boilerplate(docs, "source", keep_first=True)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark n-grams."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into sequences with power-of-two lengths."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("packing", packed),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage writes Parquet to a new directory named after it under ``output`` (the shared
    scratch space by default), and the next stage reads from there.

    ``resume`` continues an interrupted run on the same tables, skipping completed stages. Partial
    output is left in place, and that stage is rerun into a sibling directory.
    """
    output = output or generate_scratch_path(spark, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = join_path(output, name)
        if resume and (success_markers := glob(spark, f"{stage_path}*/_SUCCESS")):
            stage_path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            if resume and glob(spark, stage_path):
                stage_path = join_path(output, generate_unique_name(name))
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    main(parser=build_parser("corpus_pipeline.py", {"run": run}))
