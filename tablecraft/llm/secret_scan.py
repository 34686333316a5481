"""Detect credentials using regular expressions and the tokenizer compression ratio.

A byte-pair encoding (BPE) vocabulary encodes natural language and code at three or more characters
per token, but random strings at only one or two. This detects keys in unknown formats. Known digest
formats and word-based identifiers can look just as random, so they are ignored unless preceded by
a credential keyword.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.frames import normalize_text
from tablecraft.llm.kernels import apply_text_kernel, cache_per_worker
from tablecraft.llm.spans import span_placeholder, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

# Digests and generated ids. Not treated as secrets unless preceded by a credential keyword.
_KNOWN_FORMAT = re.compile(
    r"""
    (?i: (?:0x)? (?:[0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}  # MD5, SHA-1, SHA-2
                  | [0-9a-f]{96} | [0-9a-f]{128})
       | (?:md5|sha1|sha224|sha256|sha384|sha512) [-_] .+                      # a named digest
       | [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )                       # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                              # ULID
    """,
    re.VERBOSE,
)
_SECRET_NAME = re.compile(
    r"(?i)(key|token|secret|password|auth|bearer|credential)s?[\W_]*\Z"
)
_NAME_LOOKBACK_CHARS = 24

# Matches single-case words, numbers and camelCase names. Many real keys also match.
_IDENTIFIER = re.compile(
    "[a-z_/-]+[0-9]{0,4}|[A-Z_/-]+[0-9]{0,4}|[0-9_/+-]+|(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+[_/-]?)++"
)
_LETTER_RUN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Token budget for a word: one token per this many letters, with a minimum of one token.
_LETTERS_PER_TOKEN = 3

# The pattern that the vocabularies' original tokenizer uses to split text before BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the pre-token length, so long strings are encoded in chunks.
_ENCODE_CHUNK_SIZE = 1024


def _load_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, filter(None, ranks.splitlines()))
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=merges,
        special_tokens={},
    )


def _pattern_spans(text: str) -> Iterator[tuple]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield *match.span(), "assign"
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from ((*match.span(), kind) for match in pattern.finditer(text))


def _count_tokens(value: str, encoding: tiktoken.Encoding) -> int:
    chunks = (
        value[start : start + _ENCODE_CHUNK_SIZE]
        for start in range(0, len(value), _ENCODE_CHUNK_SIZE)
    )
    return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def _is_identifier(value: str, encoding: tiktoken.Encoding) -> bool:
    """Return whether a string matches ``_IDENTIFIER`` and its letter runs tokenize like words."""
    if not _IDENTIFIER.fullmatch(value):
        return False
    words = _LETTER_RUN.findall(value)
    # Words tokenize most efficiently as they appear in prose: lowercase, with a leading space.
    prose = "".join(f" {word.lower()}" for word in words)
    effective_length = sum(max(len(word), _LETTERS_PER_TOKEN) for word in words)
    return _count_tokens(prose, encoding) * _LETTERS_PER_TOKEN <= effective_length


def _is_harmless(
    value: str, text: str, start: int, encoding: tiktoken.Encoding
) -> bool:
    if _SECRET_NAME.search(text, max(start - _NAME_LOOKBACK_CHARS, 0), start):
        return False
    return bool(_KNOWN_FORMAT.fullmatch(value)) or _is_identifier(value, encoding)


def scan_secrets(
    docs: DataFrame,
    ranks_path: str,
    max_chars_per_token: float = 1.9,
    min_length: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` of detected secrets and the ``redacted`` text.

    Spans have a ``start``, an ``end`` and one of these kinds, and are ordered by start, then kind:

    - ``assign``: a name such as ``password`` assigned a value of 12 or more characters;
    - ``access``: a cloud access key; ``hex``: 16 or more lowercase hexadecimal digits;
    - ``random``: ``min_length`` or more base64 characters whose compression ratio is below
      ``max_chars_per_token``, using the tiktoken rank file at ``ranks_path``. Known digests and
      word-based identifiers are flagged only after a keyword such as ``key`` or ``bearer``.

    Kinds are detected independently and may overlap. A null or empty text yields no spans and an
    empty ``redacted`` string. The scan requires no shuffle.
    """
    get_encoding = cache_per_worker(
        docs.sparkSession, _load_encoding, Path(ranks_path).read_bytes()
    )
    candidate_pattern = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")

    def find_random_spans(text: str) -> Iterator[tuple]:
        for match in candidate_pattern.finditer(text):
            value = match[0].rstrip("=")
            looks_random = (
                len(value) / _count_tokens(value, get_encoding()) < max_chars_per_token
            )
            if looks_random and not _is_harmless(
                value, text, match.start(), get_encoding()
            ):
                yield *match.span(), "random"

    def find_secret_spans(text: str) -> list[tuple]:
        return sorted(
            [*_pattern_spans(text), *find_random_spans(text)], key=lambda span: span[0]
        )

    def kernel(texts: list[bytes]):
        return [[find_secret_spans(text.decode()) for text in texts]]

    scan_result = apply_text_kernel(
        kernel, "spans array<struct<start: int, end: int, kind: string>>"
    )
    redacted = replace_spans(
        normalize_text(), F.col("spans"), lambda span, _: span_placeholder(span)
    )
    scanned_docs = docs.select("doc_id", "text", scan_result["spans"].alias("spans"))
    return scanned_docs.select("doc_id", "spans", redacted.alias("redacted"))
