from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablecraft.llm.queries import TOKENIZER_FILE
from tablecraft.llm.tokens import vocabulary_path
from tests.llm import brute_force
from tests.support import SPARK_EXCEPTIONS, assert_rows_equal


def run(spark, data_dir, output_dir):
    """Run the pipeline and return the rows written by each stage."""
    corpus_pipeline.run(spark, data_dir, output_dir)
    return [
        pq.read_table(f"{output_dir}/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def get_texts_by_doc_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def get_nonblank_lines(row):
    return [line.strip() for line in (row["text"] or "").split("\n") if line.strip()]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, data_dir, records, folder
):
    *stages, token_chunks = run(spark, data_dir, folder("stages"))
    non_toxic, line_deduped, doc_deduped, decontaminated = stages
    assert {tuple(rows[0]) for rows in stages} == {tuple(records("documents")[0])}

    non_toxic_texts = get_texts_by_doc_id(non_toxic)
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in non_toxic_texts)
        for label in records("labels")
    )
    assert outcomes[1, False] > 5 * outcomes[1, True] and outcomes[0, False] <= 2

    sites_by_line = defaultdict(set)
    for row in non_toxic:
        for line in get_nonblank_lines(row):
            sites_by_line[line] |= {row["source"]} - {None}
    counts_before, counts_after = (
        Counter(line for row in rows for line in get_nonblank_lines(row))
        for rows in stages[:2]
    )
    assert counts_after == {
        line: 1 if len(sites_by_line[line]) >= 5 else count
        for line, count in counts_before.items()
    }
    assert (
        counts_after != counts_before
        and get_texts_by_doc_id(line_deduped).keys() == non_toxic_texts.keys()
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in line_deduped
        if row["text"] is not None
    )

    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"]) for row in line_deduped
    }
    min_doc_ids = set(
        brute_force.components(
            fingerprints, brute_force.close(fingerprints, 3)
        ).values()
    )
    assert (
        sorted(row["doc_id"] for row in doc_deduped)
        == sorted(min_doc_ids)
        != sorted(fingerprints)
    )

    items = [(item["item_id"], item["text"]) for item in records("benchmark")]
    overlaps = zip(
        doc_deduped,
        brute_force.contamination([row["text"] for row in doc_deduped], items),
    )
    expected_rows = [
        row
        for row, (n_words, n_hit, _) in overlaps
        if not n_hit or 20 * n_hit < n_words
    ]
    assert (
        get_texts_by_doc_id(decontaminated)
        == get_texts_by_doc_id(expected_rows)
        != get_texts_by_doc_id(doc_deduped)
    )

    tokens_by_doc_id = defaultdict(list)
    for chunk in sorted(token_chunks, key=lambda chunk: chunk["start"]):
        tokens_by_doc_id[chunk["doc_id"]].extend(memoryview(chunk["ids"]).cast("I"))
    expected_tokens = brute_force.encode_texts(
        vocabulary_path(TOKENIZER_FILE), get_texts_by_doc_id(decontaminated).values(), 1
    )
    assert tokens_by_doc_id == dict(
        zip(get_texts_by_doc_id(decontaminated), expected_tokens)
    )


def write_input_tables(folder, table, docs):
    docs.write.parquet(folder("documents.parquet"))
    table("doc_id bigint, toxic int", (4, None)).write.parquet(folder("labels.parquet"))
    table("item_id bigint, text string", (1, "same row")).write.parquet(
        folder("benchmark.parquet")
    )


def test_preserves_columns_of_edge_case_rows_across_stages(
    spark, odd_corpus, table, folder
):
    docs = odd_corpus.selectExpr("*", "bigint(NULL) AS n_chars")
    write_input_tables(folder, table, docs)
    *stages, token_chunks = run(spark, folder(), folder("stages"))
    assert [len(rows) for rows in stages] == [13, 13, 9, 8]
    assert all(list(rows[0]) == docs.columns for rows in stages)
    assert sum(chunk["start"] == 0 for chunk in token_chunks) == 8


def test_line_dedup_preserves_schema(spark, corpus, folder):
    docs = corpus("one line")
    assert (
        corpus_pipeline.without_boilerplate(spark, docs, folder()).dtypes == docs.dtypes
    )


def test_resumes_from_failed_stage(spark, corpus, folder, monkeypatch):
    corpus("a", "b", "c").write.parquet(folder("documents.parquet"))
    predicates = ["doc_id > 0", "boolean(raise_error(text))", "doc_id < 2"]

    def apply_next_filter(spark, docs, sf_dir):
        return docs.filter(predicates.pop(0))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", apply_next_filter), ("second", apply_next_filter)],
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        corpus_pipeline.run(spark, folder(), folder("stages"))
    for _ in range(2):
        resumed_df = corpus_pipeline.run(spark, folder(), folder("stages"), resume=True)
        assert_rows_equal(resumed_df, [(1, "b", "a")])


def test_empty_corpus_produces_empty_stage_outputs(spark, corpus, table, folder):
    write_input_tables(folder, table, corpus())
    assert run(spark, folder(), folder("stages")) == [[]] * 5
