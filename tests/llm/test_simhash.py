import random
from itertools import pairwise

import numpy as np
import pytest

from tablecraft.llm.components import EDGE_SCHEMA, connected_components
from tablecraft.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tablecraft.session import session_settings
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, get_physical_plan


def generate_clustered_fingerprints():
    """Generate distinct signed fingerprints in one large cluster and many small ones."""
    rng = random.Random(3)
    fingerprints = set()
    for cluster_size in (600, *[5] * 60):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, 5))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    return {fingerprint: fingerprint for fingerprint in fingerprints}


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_pivot_pruning_preserves_all_close_pairs(distance):
    fingerprints = generate_clustered_fingerprints()
    actual = find_close_pairs(
        np.array(list(fingerprints)), np.zeros(len(fingerprints), int), distance
    )
    expected = brute_force.close(fingerprints, distance)
    assert sorted(map(sorted, zip(*actual))) == sorted(map(sorted, expected))


@pytest.mark.parametrize("max_bucket", [1024, 64])
def test_splitting_oversized_buckets_preserves_connected_components(table, max_bucket):
    fingerprints = generate_clustered_fingerprints()
    edges = link_fingerprints(
        table("fingerprint bigint", *zip(fingerprints)), 3, max_bucket
    ).collect()
    expected = brute_force.components(fingerprints, brute_force.close(fingerprints, 3))
    assert brute_force.components(fingerprints, edges) == expected


def test_large_path_and_star_graphs_each_form_one_component(table):
    nodes = random.Random(5).sample(range(-(10**6), 10**6), 36_000)
    edges = [
        *pairwise(nodes[:24_000]),
        *((nodes[-1], node) for node in nodes[24_000:-1]),
    ]
    edges_df = table(EDGE_SCHEMA, *(sorted(edge, reverse=True) for edge in edges * 2))
    assert dict(connected_components(edges_df).collect()) == brute_force.components(
        nodes, edges
    )


def test_groups_exact_and_near_duplicates_under_min_doc_id(corpus):
    words = [f"word{i}" for i in range(3000)]
    texts = [
        " ".join(words),
        "\n".join(words).upper(),
        " ".join(words[:-2]),
        "other words",
    ]
    docs = corpus(*((9 - i, text, "a") for i, text in enumerate(texts)))
    assert_rows_equal(
        near_duplicate_groups(docs).drop("fingerprint"),
        [(9, 7), (8, 7), (7, 7), (6, 6)],
    )


def test_assigns_group_to_every_edge_case_row(odd_corpus):
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        fingerprint = brute_force.simhash(text)
        expected.append(
            (
                doc_id,
                (fingerprint + 2**63) % 2**64 - 2**63,
                doc_id if fingerprint else 1,
            )
        )
    assert_rows_equal(near_duplicate_groups(odd_corpus), expected)


def test_keeps_one_complete_row_per_group(odd_corpus):
    rows = odd_corpus.collect()
    deduped_df = drop_near_duplicates(odd_corpus)
    assert deduped_df.dtypes == odd_corpus.dtypes
    assert_rows_equal(deduped_df, [rows[3], *rows[5:]])


def test_drops_duplicate_rows_before_single_text_shuffle(spark):
    ids_df = spark.range(0, 900, 1, 4).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    docs = ids_df.selectExpr("doc_id", "string(doc_id) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs)
        assert_rows_equal(deduped_df, docs.distinct())
    # Plans print from output to source, so operators below the Exchange run before the shuffle.
    _, before_shuffle = (
        get_physical_plan(deduped_df).partition("Range")[0].split("Exchange")
    )
    assert "WindowGroupLimit" in before_shuffle


def test_empty_corpus_returns_no_rows(corpus):
    assert near_duplicate_groups(corpus()).collect() == []
    assert drop_near_duplicates(corpus()).collect() == []
