import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablecraft.llm.shards import feistel_slots, read_sequences, write_training_shards
from tablecraft.llm.tokens import vocabulary_path
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS

WORD_BPE_PATH = vocabulary_path("word_bpe_49k.json")
SHARD_OPTIONS = {
    "key": "k",
    "end_id": 49407,
    "sequence_length": 64,
    "sequences_per_shard": 500,
}


def write(docs, path, **overrides):
    return sorted(
        write_training_shards(
            docs, WORD_BPE_PATH, path, **SHARD_OPTIONS | overrides
        ).collect()
    )


def read_shard_bytes(path):
    return [file.read_bytes() for file in sorted(Path(path).glob("*.bin"))]


@given(st.integers(1, 3000), st.text(max_size=5))
def test_slots_are_a_permutation(size, key):
    assert sorted(feistel_slots(np.arange(size), size, key)) == list(range(size))


def test_slots_are_uncorrelated_across_adjacent_ids_and_keys():
    sequence_ids = np.arange(10_000)
    slots_a, slots_b = (feistel_slots(sequence_ids, 10**12 + 1, key) for key in "ab")
    assert slots_a.max() <= 10**12
    assert (
        np.abs(
            np.corrcoef([sequence_ids, slots_a, slots_b, np.roll(slots_a, 1)])
            - np.eye(4)
        ).max()
        < 0.05
    )


def test_edge_case_rows_round_trip_through_shards(odd_corpus, folder):
    path = folder("with space")
    index = write(odd_corpus, path)
    shards = read_shard_bytes(path)
    assert [row.slot for row in index] == sorted(row.sequence_id for row in index)
    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {500 * 128}

    actual_tokens = Counter()
    for row, ids in zip(index, read_sequences(path), strict=True):
        assert (
            shards[row.shard][row.byte_offset : row.byte_offset + 128] == ids.tobytes()
        )
        assert zlib.crc32(ids) == row.crc32 and set(ids[row.n_tokens :]) <= {49407}
        positions = [
            (part.doc_id, part.start + i)
            for part in row.parts
            for i in range(part.length)
        ]
        actual_tokens.update(zip(positions, ids[: row.n_tokens].tolist(), strict=True))
    expected_tokens = brute_force.encode_texts(
        WORD_BPE_PATH, [text for _, text, _ in EDGE_CASE_ROWS], 49407
    )
    assert actual_tokens == Counter(
        ((row[0], offset), token_id)
        for row, ids in zip(EDGE_CASE_ROWS, expected_tokens)
        for offset, token_id in enumerate(ids)
    )

    for slot in (1, 500, 777, len(index), len(index) + 1):
        resumed_checksums = [zlib.crc32(ids) for ids in read_sequences(path, slot)]
        assert resumed_checksums == [row.crc32 for row in index[slot:]]


def test_shard_bytes_are_deterministic_for_corpus_and_key(corpus, folder):
    docs = corpus(*(f"text number {i}" for i in range(700)))
    write(docs, folder("a"), sequences_per_shard=20)
    write(docs.repartition(3), folder("b"), sequences_per_shard=20, passes=1)
    write(docs, folder("c"), sequences_per_shard=20, passes=1, key="other")
    assert (
        read_shard_bytes(folder("a"))
        == read_shard_bytes(folder("b"))
        != read_shard_bytes(folder("c"))
    )


def test_large_token_ids_use_four_bytes(corpus, folder):
    write(corpus(""), folder("wide"), end_id=70_000)
    assert [ids.tolist() for ids in read_sequences(folder("wide"))] == [[70_000] * 64]


def test_empty_corpus_commits_output_that_cannot_be_overwritten(corpus, folder):
    assert write(corpus(), folder("none")) == list(read_sequences(folder("none"))) == []
    with pytest.raises(FileExistsError):
        write(corpus("more"), folder("none"))
