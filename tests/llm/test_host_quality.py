import numpy as np
import pytest

from tablecraft.llm.host_quality import (
    apply_host_rules,
    check_documents,
    fit_beta_prior,
    extract_host,
)
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import assert_rows_equal

HIGH_QUALITY_TEXT = " ".join(f"word{i}" for i in range(60))
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_computes_metrics_for_edge_case_rows(odd_corpus):
    assert_rows_equal(
        apply_host_rules(odd_corpus, "source").select(*METRIC_COLUMNS, "kept"),
        [
            (doc_id, *brute_force.statistics(text), False)
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )


def test_counts_repeated_ngrams_and_lines_per_document(corpus):
    texts = ["a b c", "a b c", "a b", "c a b", "a a a a", "a b c x a b\nc A b c"]
    texts.append("x\n\n\nx\nx \n<|")
    assert_rows_equal(
        check_documents(corpus(*texts), "source").select(METRIC_COLUMNS),
        [(doc_id, *brute_force.statistics(text)) for doc_id, text in enumerate(texts)],
    )


def test_reports_failed_rules_by_name(corpus):
    failing_text_by_rule = {
        "too_short": "too few words",
        "repeated_words": f"{HIGH_QUALITY_TEXT} {HIGH_QUALITY_TEXT}",
        "repeated_lines": HIGH_QUALITY_TEXT + "\nmenu" * 11,
        "symbols": f"{HIGH_QUALITY_TEXT} #######",
        "word_length": f"{HIGH_QUALITY_TEXT} {'x' * 900}",
    }
    rows = check_documents(
        corpus(HIGH_QUALITY_TEXT, *failing_text_by_rule.values()), "source"
    ).collect()
    assert [row.failed_rules for row in rows] == [
        [],
        *([rule] for rule in failing_text_by_rule),
    ]


def test_rejects_low_quality_host_only_with_enough_documents(corpus):
    host_counts = {f"fine{i}": (i % 5, 20) for i in range(30)}
    host_counts |= {"spam": (90, 100), "unlucky": (2, 3), None: (90, 100)}
    pages = [
        (host, i < failures)
        for host, (failures, total) in host_counts.items()
        for i in range(total)
    ]
    docs = corpus(
        *(
            (i, "bad" if failed else HIGH_QUALITY_TEXT, host)
            for i, (host, failed) in enumerate(pages)
        )
    )
    rows = apply_host_rules(docs, "source").collect()
    assert {row.host for row in rows if row.host_rejected} == {"spam"}
    assert_rows_equal(
        [(row.doc_id, row.kept) for row in rows],
        [(i, not failed and host != "spam") for i, (host, failed) in enumerate(pages)],
    )


def test_recovers_beta_prior_from_simulated_hosts(table):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 80, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(
        "documents bigint, failures bigint",
        *zip(doc_counts.tolist(), failures.tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(table):
    urls_df = table(
        "url string", ["https://WWW.Example.org:8080/a?b"], ["no url"], [None]
    )
    assert_rows_equal(
        urls_df.select(extract_host("url")), [["example.org"], [None], [None]]
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert apply_host_rules(corpus(), "source").collect() == []
