from tablecraft.llm.line_dedup import remove_boilerplate
from tests.support import assert_rows_equal


def test_detects_boilerplate_by_distinct_site_count_not_frequency(corpus):
    docs = corpus(
        (1, "Cookies\nown\nown\nown\n\nfirst", "a"),
        (2, "own\n  Cookies\r\n\nCookies", "a"),
        (3, "Cookies", "b"),
        (4, "pair\n\nCookies\ncookies", ""),
        (5, "Cookies\npair\n\n", None),
        (6, "pair\n\n", "b"),
        (7, None, "c"),
    )
    assert_rows_equal(
        remove_boilerplate(docs, "source", 3, count_as="n").drop("source"),
        [
            (1, "own\nown\nown\n\nfirst", 1),
            (2, "own\n", 2),
            (3, "", 1),
            (4, "pair\n\ncookies", 1),
            (5, "pair\n\n", 1),
            (6, "pair\n\n", 0),
            (7, None, 0),
        ],
    )


def test_site_counts_are_exact_near_threshold(corpus):
    # A 64-register sketch has an estimation error of about 13 sites here.
    def build_text(site, upper_bound):
        return "\n".join(
            f"on {n_sites} sites" for n_sites in range(site + 1, upper_bound)
        )

    docs = corpus(
        *((site, build_text(site, 300), f"site {site}") for site in range(299))
    )
    cleaned_df = remove_boilerplate(docs.repartition(4), "source", 100, sketch_bits=6)
    assert_rows_equal(
        cleaned_df.drop("source"),
        [(site, build_text(site, 100)) for site in range(299)],
    )


def test_keep_first_preserves_first_occurrence(corpus):
    docs = corpus((2, "news\ntwo", "a"), (1, "one\nnews\nnews", "b"))
    cleaned_df = remove_boilerplate(docs, "source", 2, keep_first=True)
    assert_rows_equal(cleaned_df, [(2, "two", "a"), (1, "one\nnews", "b")])


def test_cleans_rows_with_duplicate_or_null_ids_independently(corpus):
    texts = [("ad\nx", "a"), ("y\nad", "b"), ("y\nad", "b")]
    docs = corpus(*((doc_id, *row) for doc_id in (1, None) for row in texts))
    assert_rows_equal(
        remove_boilerplate(docs, "source", 2).drop("source"),
        [(doc_id, text) for doc_id in (1, None) for text in "xyy"],
    )


def test_preserves_edge_case_rows_and_schema(odd_corpus):
    cleaned_df = remove_boilerplate(odd_corpus, "source", 2)
    assert cleaned_df.dtypes == odd_corpus.dtypes
    assert_rows_equal(cleaned_df, odd_corpus)


def test_empty_corpus_returns_no_rows(corpus):
    assert remove_boilerplate(corpus(), "source").collect() == []
