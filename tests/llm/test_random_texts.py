"""Compare the operators with brute-force references on random texts made of edge-case fragments."""

import random
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablecraft.llm.decontamination import find_contamination
from tablecraft.llm.host_quality import check_documents
from tablecraft.llm.lattice import load_vocabulary
from tablecraft.llm.likelihood import score_likelihood
from tablecraft.llm.line_dedup import remove_boilerplate
from tablecraft.llm.personal_data import ENTITY_RECOGNIZERS, sanitise
from tablecraft.llm.secret_scan import scan_secrets
from tablecraft.llm.simhash import fingerprint
from tablecraft.llm.tokens import tokenize, vocabulary_path
from tests.llm import brute_force
from tests.support import assert_rows_equal

WHITESPACE_FRAGMENTS = [*"    \n\n\t\r\v\f\x1c\x85\xa0 　﻿\x00"]
LETTER_FRAGMENTS = [*"aAbJTsİıſKßÉéΣσ中😀²́̈̌�", "'s", "'LL", "<|endoftext|>"]
PROSE_FRAGMENTS = [
    *WHITESPACE_FRAGMENTS,
    *LETTER_FRAGMENTS,
    *".,#<_-7",
    *["a b c ", "A b\n", " the "] * 4,
]

# All addresses, numbers and keys are fake test data.
PII_FRAGMENTS = [
    *"@@..++--  ()0199",
    *"ann@example .org 10.0 .255 .256 .0000000000007 .99999999999 +1555 0100123".split(),
    *["4111 1111 ", "1111-1111", "4111111111111111", "192.0.2.1", "Zed "],
]
SECRET_FRAGMENTS = [
    *"\"'==:: /",
    *"password PASSWD Secret ſecret toKen token api_key APIKEY AKIA".split(),
    *["EXAMPLE", "0123abcd", "deadbeef", "token=", "AKIAEXAMPLE0000000"] * 2,
]


def generate_random_texts(fragments, count=1500, longest=30):
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def collect_sorted_by_doc_id(df, *columns):
    return [row[1:] for row in sorted(df.select("doc_id", *columns).collect())]


def test_token_ids(corpus):
    texts = generate_random_texts(PROSE_FRAGMENTS)
    path = vocabulary_path("word_bpe_49k.json")
    result_df = tokenize(corpus(*texts), path, end_id=1).select("row.doc_id", "ids")
    expected_tokens = brute_force.encode_texts(path, texts, 1)
    assert collect_sorted_by_doc_id(result_df, "ids") == [
        (struct.pack(f"<{len(ids)}I", *ids),) for ids in expected_tokens
    ]


def test_statistics(corpus):
    texts = generate_random_texts(PROSE_FRAGMENTS)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = check_documents(corpus(*texts), "source")
    assert collect_sorted_by_doc_id(result_df, *metric_columns) == list(
        map(brute_force.statistics, texts)
    )


def test_fingerprints(corpus):
    texts = generate_random_texts(PROSE_FRAGMENTS)
    rows = collect_sorted_by_doc_id(corpus(*texts), fingerprint())
    assert [bits % 2**64 for (bits,) in rows] == list(map(brute_force.simhash, texts))


def test_boilerplate(corpus):
    rows = [
        (i, text, f"site {i % 9}")
        for i, text in enumerate(generate_random_texts([*PROSE_FRAGMENTS, *"\n" * 30]))
    ]
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(None, map(bytes.strip, text.encode().split(b"\n"))):
            sites_by_line[line].add(site)
    expected = [
        (
            "\n".join(
                line
                for line in text.split("\n")
                if len(sites_by_line[line.encode().strip()]) < 5
            ),
        )
        for _, text, _ in rows
    ]
    assert (
        collect_sorted_by_doc_id(remove_boilerplate(corpus(*rows), "source"), "text")
        == expected
    )


def test_contamination(corpus, table):
    items = list(enumerate(generate_random_texts(PROSE_FRAGMENTS, count=30)))
    texts = generate_random_texts(
        [*PROSE_FRAGMENTS, *(text for _, text in items)], longest=8
    )
    result_df = find_contamination(
        corpus(*texts), table("item_id bigint, text string", *items)
    )
    expected = list(brute_force.contamination(texts, items))
    assert (
        collect_sorted_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected
    )


def test_personal_data(corpus):
    texts = generate_random_texts(
        [*PII_FRAGMENTS * 3, *WHITESPACE_FRAGMENTS, *LETTER_FRAGMENTS]
    )
    rows = collect_sorted_by_doc_id(sanitise(corpus(*texts)), "spans")
    entities = [
        sorted(tuple(span) for span in spans if span.kind in ENTITY_RECOGNIZERS)
        for (spans,) in rows
    ]
    assert entities == [sorted(brute_force.personal_data(text)) for text in texts]
    assert {kind for spans in entities for *_, kind in spans} == set(ENTITY_RECOGNIZERS)


def test_secrets(corpus):
    texts = generate_random_texts(
        [*SECRET_FRAGMENTS * 3, *WHITESPACE_FRAGMENTS, *LETTER_FRAGMENTS]
    )
    result_df = scan_secrets(corpus(*texts), vocabulary_path("byte_bpe_50k.tiktoken"))
    pattern_matches = collect_sorted_by_doc_id(
        result_df, F.filter("spans", lambda span: span.kind != "random")
    )
    assert pattern_matches == [(brute_force.secrets(text),) for text in texts]


def test_likelihood(corpus):
    texts = generate_random_texts(PROSE_FRAGMENTS)
    holdout_mask = [doc_id % 7 == 2 for doc_id in range(len(texts))]
    vocabulary = load_vocabulary(vocabulary_path("piece_bpe_32k.model"))
    result_df = score_likelihood(
        corpus(*texts), vocabulary, F.col("doc_id") % 7 == 2, 0, 50
    )
    rows = collect_sorted_by_doc_id(
        result_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "word_score",
        "score",
    )
    baseline = [
        (i, *scores)
        for i, scores in enumerate(
            brute_force.compute_unigram_scores(texts, holdout_mask)
        )
    ]
    assert_rows_equal([row[:-1] for row in rows], baseline)
    weights = dict(zip(*vocabulary))
    expected = [brute_force.text_log_probability(text, weights) for text in texts]
    assert [row[-1] for row in rows] == pytest.approx(expected)
