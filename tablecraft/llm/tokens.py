"""Tokenize documents and compute offsets for numbering the derived rows deterministically."""

import math
import os
import re
import string
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecraft.llm.frames import row_key
from tablecraft.llm.kernels import (
    BoundedCache,
    WordBatch,
    apply_text_kernel,
    cache_per_worker,
)

# Documents are hashed into buckets (the ``lane`` column), each sorted by a single task. The bucket
# count is capped because bucket sizes are collected to the driver; bucket size is not capped.
DOCUMENTS_PER_BUCKET = 256
MAX_BUCKETS = 1 << 16

# About 120 MB per Python worker.
_WORD_CACHE_SIZE = 800_000

# Latin-1 letters, and a pattern for a run of them with optional trailing ASCII punctuation.
_LETTERS = "".join(
    c for c in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if c.isalpha()
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!-/:-@]*)")
_PROBE_TEXT = f"It's  {_LETTERS}, (two)\tWords;\n\n12.5% camelCase end."
# UTF-8 lead byte of the accents that compose with ASCII letters, some only with lowercase ones.
_COMBINING_ACCENT = 0xCC


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER = _byte_mask(string.ascii_letters)
_IS_PUNCTUATION = _byte_mask(string.punctuation)


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of an Arrow binary array as NumPy arrays."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _pretokenize(words: WordBatch) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split words where punctuation follows a letter; return pre-tokens and per-text offsets."""
    offsets, data = _offsets_and_bytes(words.values)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    text_offsets = np.searchsorted(boundaries, offsets[np.cumsum([0, *words.counts])])
    return (
        pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers),
        text_offsets,
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when words are encoded independently.

    In that case a run of letters is one pre-token and is passed directly to the subword model.
    Other tokenizers are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.subwords = self.tokenizer.model.tokenize
        self.spelling = [self._spell(chr(code)) for code in range(0x100)]
        self.ignores_case = self._spell("A") == "a"
        self.known = BoundedCache(self._unit, _WORD_CACHE_SIZE)
        self.by_word = self._by_word([_PROBE_TEXT.encode()]) == [
            self._whole(_PROBE_TEXT.encode())
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids, packed as unsigned little-endian 32-bit integers."""
        return self._by_word(texts) if self.by_word else list(map(self._whole, texts))

    def _spell(self, char: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(char) if normalizer else char
        pretokens = (
            pre_tokenizer.pre_tokenize_str(text) if pre_tokenizer else [(text, None)]
        )
        return "".join(pretoken for pretoken, _ in pretokens)

    def _whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        if self.ignores_case:
            texts = [
                text if _COMBINING_ACCENT in text else text.lower() for text in texts
            ]
        pretokens, text_offsets = _pretokenize(WordBatch(texts))
        dict_array = pretokens.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            list(map(self.known.__getitem__, distinct)), pa.large_binary()
        )
        offsets, ids = _offsets_and_bytes(encoded.take(dict_array.indices))
        return [
            text_ids.tobytes()
            for text_ids in np.split(ids, offsets[text_offsets[1:-1]])
        ]

    def _unit(self, pretoken: bytes) -> bytes:
        text = pretoken.decode()
        # Lowercase ASCII words, by far the most common case, need no normalization.
        if not (pretoken.isalpha() and pretoken.islower()):
            if not (match := _PLAIN_WORD.fullmatch(text)):
                return self._whole(pretoken)
            if match[2]:
                return self.known[match[1].encode()] + self.known[match[2].encode()]
            text = text.translate(self.spelling)
        return _pack_ids([token.id for token in self.subwords(text)])


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def min_id_bytes(tokenizer_path: str, *extra_ids: int) -> int:
    """Return 2 if all vocabulary ids and ``extra_ids`` fit in 16 bits, otherwise 4."""
    max_id = max(*Tokenizer.from_file(tokenizer_path).get_vocab().values(), *extra_ids)
    return 2 if max_id < 1 << 16 else 4


def widen_ids(ids: Column, id_bytes: int) -> Column:
    """Convert packed token ids of ``id_bytes`` bytes each to packed 32-bit ids."""

    @F.arrow_udf("binary")
    def widen(batch: pa.Array) -> pa.Array:
        # Concatenating drops any buffer data before the first value of a sliced batch.
        offsets, data = _offsets_and_bytes(
            pa.concat_arrays([batch.cast(pa.large_binary())])
        )
        buffers = [
            None,
            pa.py_buffer(2 * offsets),
            pa.py_buffer(data.view("<u2").astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(batch), buffers).cast(
            batch.type
        )

    return ids if id_bytes == 4 else widen(ids)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each document, returning its ``row`` key, ``lane`` bucket, ``n_tokens`` and ``ids``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the submitting machine. The ids end with
    ``end_id`` and are packed into one binary value as unsigned little-endian integers. Special
    tokens that appear literally in a text are encoded as ordinary text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, _CachingEncoder, tokenizer_json)
    end_bytes = _pack_ids([end_id])

    def kernel(texts: list[bytes]):
        ids = [
            np.frombuffer(packed + end_bytes, "<u4")
            for packed in get_encoder().encode(texts)
        ]
        return list(map(len, ids)), [
            text_ids.astype(f"<u{id_bytes}").tobytes() for text_ids in ids
        ]

    n_buckets = min(max(math.ceil(docs.count() / DOCUMENTS_PER_BUCKET), 1), MAX_BUCKETS)
    encoded = apply_text_kernel(kernel, "n_tokens bigint, ids binary")
    return docs.select(row_key().alias("row"), encoded.alias("encoded")).select(
        "row", F.pmod(F.xxhash64("row"), F.lit(n_buckets)).alias("lane"), "encoded.*"
    )


def compute_group_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``group_start``: the total row count of the groups sorted before it.

    There must be at most a few groups per bucket, because their sizes are collected and broadcast.
    """
    sizes = (
        df.groupBy(*keys)
        .count()
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    counts = sizes["count"].to_numpy()
    offsets = sizes.select(keys).append_column(
        "group_start", pa.array(np.cumsum(counts) - counts)
    )
    return F.broadcast(df.sparkSession.createDataFrame(offsets))
