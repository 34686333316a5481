# The insults in this file are synthetic test data.
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablecraft.llm.lexicon import FuzzyLexicon, allowed_edits
from tablecraft.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm import brute_force
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id bigint, toxic int"
MODEL = ToxicityModel({"dimwit": 1.0, "nincompoop": 1.0, "oaf": 1.0})


@given(
    st.lists(st.text("abé", min_size=1, max_size=10)),
    st.lists(st.text("abéc", max_size=12)),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "c" for term in terms)]:
        distances = [(brute_force.edit_distance(word, term), term) for term in terms]
        matches = [pair for pair in distances if pair[0] <= allowed_edits(pair[1])]
        assert lexicon.closest(word) == min(matches, default=None)


@given(
    st.lists(st.from_regex(r"[abé]{1,9}\*?", fullmatch=True)),
    st.text("abéc", max_size=12),
)
def test_stem_distance_is_minimum_over_word_prefixes(terms, suffix):
    def compute_distance(word, term):
        prefixes = (
            [word[:length] for length in range(len(word) + 1)]
            if "*" in term
            else [word]
        )
        return min(
            brute_force.edit_distance(prefix, term.rstrip("*")) for prefix in prefixes
        )

    lexicon = FuzzyLexicon(terms)
    for word in [suffix, *(term.rstrip("*")[1:] + suffix for term in terms)]:
        distances = [(compute_distance(word, term), term) for term in terms]
        matches = [
            pair for pair in distances if pair[0] <= allowed_edits(pair[1].rstrip("*"))
        ]
        assert lexicon.closest(word) == min(matches, default=None)


def test_detects_misspelled_stems(corpus):
    model = ToxicityModel({"dummkopf*": 1.0, "depp*": 1.0})
    docs = corpus("dumkopf Dummk0pfes dummkopferei dummy deppen depot")
    (row,) = score_toxicity(docs, model).collect()
    expected = [("dummkopf*", 1), ("dummkopf*", 1), ("dummkopf*", 0), ("depp*", 0)]
    assert [(hit.term, hit.edits) for hit in row.hits] == expected


def test_allowlists_all_benign_words_similar_to_stem(corpus, table):
    benign_words = [f"stump{i}" for i in range(80)]
    model = fit_toxicity(
        corpus(" ".join(benign_words)), table(LABEL_SCHEMA, (0, 0)), {"stupp*": 1.0}
    )
    assert model.ordinary == {*benign_words, "stump*"}
    (row,) = score_toxicity(corpus("stumped st0ppy stuppy"), model).collect()
    assert [hit[:4] for hit in row.hits] == [
        (8, 14, "stupp*", 1),
        (15, 21, "stupp*", 0),
    ]


def test_reports_offsets_of_misspelled_terms(corpus):
    (row,) = score_toxicity(corpus("İ D1mwit, ninkompop loaf oaf"), MODEL).collect()
    assert [hit[:4] for hit in row.hits] == [
        (2, 8, "dimwit", 1),
        (10, 19, "nincompoop", 2),
        (25, 28, "oaf", 0),
    ]


def test_quoted_insults_score_lower_than_direct_abuse(corpus):
    texts = [
        "Nothing to see in this short note.",
        'The witness said "you dimwit" and left.',
        "The sign read «dimwit» in red paint.",
        "What a dimwit that man really is.",
        "You are such a dimwit, go away.",
    ]
    scores = [row.score for row in score_toxicity(corpus(*texts), MODEL).collect()]
    assert scores == sorted(set(scores))
    assert scores[1] < 0.3 < scores[3]


def test_long_document_does_not_dilute_toxic_passage(corpus):
    benign_text = "calm talk " * 20_000
    filtered_df = drop_toxic(
        corpus(benign_text + "dimwit oaf nincompoop", f"oaf {benign_text} oaf"),
        MODEL,
        0.3,
    )
    assert_rows_equal(filtered_df.select("doc_id"), [[1]])


def test_learned_terms_exclude_incidentally_cooccurring_words(corpus, table):
    rng = random.Random(8)
    vocabulary = ["dimwat", *(f"w{i}" for i in range(300))]
    texts = [rng.choices(vocabulary, k=80) for _ in range(300)]
    for words in texts[:40]:
        words += ["dimwit", "nincompoop"]
    for words in texts[:3]:
        words.append("bystander")
    labels_df = table(
        LABEL_SCHEMA,
        *((i, int(i < 40)) for i in range(300)),
        (50, None),
        (None, 1),
        (0, 1),
    )
    model = fit_toxicity(corpus(*map(" ".join, texts)), labels_df)
    assert set(model.terms) == {"dimwit", "nincompoop"} and model.ordinary == {"dimwat"}

    unseen_docs = corpus("w1 dimwitt w2 nincompop", "w1 dimwat w2 bystander")
    assert_rows_equal(drop_toxic(unseen_docs, model, 0.3).select("doc_id"), [[1]])


def test_learns_shared_stem_from_rare_inflections(corpus, table):
    texts = [f"ein dummkopf{suffix} hier" for suffix in ("", "es", "e", "s")]
    texts += [f"ein dummy {i} hier" for i in range(30)]
    model = fit_toxicity(
        corpus(*texts), table(LABEL_SCHEMA, *((i, int(i < 4)) for i in range(34)))
    )
    assert set(model.terms) == {"dummkopf*"}
    assert_rows_equal(
        drop_toxic(corpus("Dummkopferei", "dummy"), model, 0.3).select("doc_id"), [[1]]
    )


def test_exceeding_max_terms_raises_instead_of_truncating(corpus, table):
    texts = [f"{word} {i}" for word in ("oaf", "git") for i in range(5)]
    docs = corpus(*texts, *(f"calm {i}" for i in range(60)))
    labels_df = table(LABEL_SCHEMA, *((i, int(i < 10)) for i in range(70)))
    assert set(fit_toxicity(docs, labels_df, max_terms=2).terms) == {"oaf", "git"}
    with pytest.raises(ValueError, match="max_terms"):
        fit_toxicity(docs, labels_df, max_terms=1)


def test_fits_scores_and_filters_edge_case_rows(odd_corpus, table):
    labels_df = table(LABEL_SCHEMA, (1, 1), (2, 0), (5, 1), (6, 0), (8, 0))
    model = fit_toxicity(odd_corpus, labels_df, known_terms={"twice": 1.0})
    rows = odd_corpus.collect()
    assert_rows_equal(
        score_toxicity(odd_corpus, model).selectExpr("doc_id", "score >= 0.3"),
        [(row.doc_id, row.doc_id == 5) for row in rows],
    )
    assert_rows_equal(
        drop_toxic(odd_corpus, model, 0.3), [row for row in rows if row.doc_id != 5]
    )


def test_model_fit_on_empty_data_flags_nothing(corpus, table):
    model = fit_toxicity(corpus(), table(LABEL_SCHEMA))
    assert score_toxicity(corpus(), model).collect() == []
    assert drop_toxic(corpus("dimwit"), model, 0.3).count() == 1
