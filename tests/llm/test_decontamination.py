import random

import pytest

from tablecraft.llm import decontamination
from tablecraft.llm.decontamination import decontaminate, find_contamination
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id bigint, text string"
COUNT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


def generate_random_texts(seed, count, longest):
    rng = random.Random(seed)
    fragments = ["a ", "B, ", "b\n", "é-", "É ", "7_"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(2, longest))) for _ in range(count)
    ]


def assert_matches_brute_force(corpus, table, **options):
    texts = generate_random_texts(1, 150, 30)
    items = list(enumerate(generate_random_texts(2, 12, 9)))
    result_df = find_contamination(
        corpus(*texts), table(BENCHMARK_SCHEMA, *items), window_words=4, **options
    )
    expected = enumerate(brute_force.contamination(texts, items, 4))
    assert_rows_equal(
        result_df.select(COUNT_COLUMNS),
        [(doc_id, *counts) for doc_id, counts in expected],
    )


@pytest.mark.parametrize("block_bytes", [10**6, 600])
def test_results_are_independent_of_benchmark_block_size(corpus, table, block_bytes):
    assert_matches_brute_force(corpus, table, block_bytes=block_bytes)


def test_resolves_hash_collisions_by_comparing_words(corpus, table, monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", 1)
    assert_matches_brute_force(corpus, table)


def test_drops_documents_at_five_percent_overlap_and_optionally_cuts_spans_below(
    corpus, table
):
    benchmark_df = table(BENCHMARK_SCHEMA, (1, "thé answer"))
    at_threshold, below_threshold = (
        "😀 " * n_words + "THé, answer!" for n_words in (38, 39)
    )
    docs = corpus(at_threshold, below_threshold, "thé", "answer", None)
    clean_rows = [["thé"], ["answer"], [None]]
    assert_rows_equal(
        decontaminate(docs, benchmark_df).select("text"),
        [[below_threshold], *clean_rows],
    )
    trimmed_df = decontaminate(docs, benchmark_df, cut_spans=True)
    assert_rows_equal(trimmed_df.select("text"), [["😀 " * 39 + "!"], *clean_rows])


def test_handles_edge_case_documents_and_benchmark_items(odd_corpus, table):
    items = [
        (1, None),
        (2, "?!"),
        (None, "same row"),
        (10, "one"),
        (9, "one"),
        (9, "ONE"),
    ]
    expected = list(
        brute_force.contamination([text for _, text, _ in EDGE_CASE_ROWS], items)
    )
    assert_rows_equal(
        find_contamination(odd_corpus, table(BENCHMARK_SCHEMA, *items)).select(
            COUNT_COLUMNS
        ),
        [(row[0], *counts) for row, counts in zip(EDGE_CASE_ROWS, expected)],
    )
    for block_bytes in (10**6, 50):
        cleaned_df = decontaminate(
            odd_corpus, table(BENCHMARK_SCHEMA, *items), block_bytes=block_bytes
        )
        assert cleaned_df.dtypes == odd_corpus.dtypes
        assert_rows_equal(
            cleaned_df,
            [
                row
                for row, counts in zip(odd_corpus.collect(), expected)
                if not counts[1]
            ],
        )


def test_handles_empty_corpus_or_benchmark(corpus, table):
    assert (
        find_contamination(corpus(), table(BENCHMARK_SCHEMA, (1, "a"))).collect() == []
    )
    assert_rows_equal(
        find_contamination(corpus("a b"), table(BENCHMARK_SCHEMA)),
        [(0, 2, 0, [], [], False)],
    )
    no_words_df = find_contamination(corpus("..."), table(BENCHMARK_SCHEMA, (1, "a b")))
    assert_rows_equal(no_words_df, [(0, 0, 0, [], [], False)])
