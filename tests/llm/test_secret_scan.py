# All credentials in this file are fake test data.
import base64
import hashlib
import random
import string
import uuid
from pathlib import Path

import pytest

from tablecraft.llm.secret_scan import _load_encoding, scan_secrets
from tablecraft.llm.tokens import vocabulary_path
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, get_physical_plan

BPE_RANKS_PATH = vocabulary_path("byte_bpe_50k.tiktoken")


def by_pattern(row):
    return [tuple(span) for span in row.spans if span.kind != "random"]


def test_patterns_match_brute_force_without_shuffle(corpus):
    rng = random.Random(6)
    fragments = [
        *"=: '😀",
        "Token",
        "API_key=",
        "ſecret=",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "01234567",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(2000)]
    result_df = scan_secrets(corpus(*texts), BPE_RANKS_PATH)
    assert list(map(by_pattern, result_df.collect())) == list(
        map(brute_force.secrets, texts)
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_detects_keys_of_unknown_format(corpus):
    rng = random.Random(7)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)]
    rows = scan_secrets(
        corpus(*(f"é use {key}." for key in keys)), BPE_RANKS_PATH
    ).collect()
    assert sum(row.redacted == "é use [RANDOM]." for row in rows) >= 495


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase + string.digits,
        string.ascii_lowercase + "234567",
        string.ascii_lowercase,
        string.ascii_uppercase,
    ],
)
def test_single_case_keys_are_not_misclassified_as_identifiers(corpus, alphabet):
    rng = random.Random(7)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    rows = scan_secrets(
        corpus(*(f"é use {key}." for key in keys)), BPE_RANKS_PATH
    ).collect()
    detected_keys = [
        key for key, row in zip(keys, rows) if row.redacted == "é use [RANDOM]."
    ]
    encoding = _load_encoding(Path(BPE_RANKS_PATH).read_bytes())
    assert detected_keys == [
        key for key in keys if len(key) / len(encoding.encode(key)) < 1.9
    ]
    assert len(detected_keys) >= 400


def test_redacts_identifier_like_key_after_credential_keyword(corpus):
    value = "go7up4we2it9no3my8at1"
    texts = [f"Bearer {value}", f"Column {value}", "Bearer qzx7kvw42jhq9xzp3wfk81vbn"]
    texts.append("key: DEFAULT_CONNECTION_TIMEOUT_MS")
    expected = ["Bearer [RANDOM]", texts[1], "Bearer [RANDOM]", texts[3]]
    assert [
        row.redacted for row in scan_secrets(corpus(*texts), BPE_RANKS_PATH).collect()
    ] == expected


def test_does_not_redact_digests_identifiers_or_words(corpus):
    digest = hashlib.sha256(b"a file")
    texts = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        str(uuid.UUID(bytes=digest.digest()[:16])),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "XMLHttpRequestUploadProgress2 DEFAULT_CONNECTION_TIMEOUT_MS getUtf8ByteLengthOfString",
        "/usr/lib/python3/site-packages/numpy Donaudampfschifffahrtsgesellschaft",
    ]
    assert [
        row.redacted for row in scan_secrets(corpus(*texts), BPE_RANKS_PATH).collect()
    ] == texts


def test_redacts_digest_after_credential_keyword(corpus):
    value = hashlib.sha1(b"a key").hexdigest().upper()
    rows = scan_secrets(
        corpus(f"X-Auth: {value}", f"Author: {value}"), BPE_RANKS_PATH
    ).collect()
    assert [row.redacted for row in rows] == ["X-Auth: [RANDOM]", f"Author: {value}"]


def test_overlapping_spans_are_redacted_once(corpus):
    (row,) = scan_secrets(
        corpus("set token=0a1b2c3d4e5f60718293a4b5 now"), BPE_RANKS_PATH
    ).collect()
    assert [span.kind for span in row.spans] == ["assign", "hex", "random"]
    assert row.redacted == "set [ASSIGN] now"


def test_scans_edge_case_rows(odd_corpus):
    assert_rows_equal(
        [
            (row.doc_id, by_pattern(row))
            for row in scan_secrets(odd_corpus, BPE_RANKS_PATH).collect()
        ],
        [(doc_id, brute_force.secrets(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert scan_secrets(corpus(), BPE_RANKS_PATH).collect() == []
