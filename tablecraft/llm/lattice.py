"""Subword segmentation lattices for batches of words, stored as NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor


class Vocabulary(NamedTuple):
    """UTF-8 encoded subword pieces and their probabilities. A space marks the start of a word.

    The first 256 pieces are single-byte fallbacks, so any word can be segmented. The last piece is
    empty and represents the end-of-text token.
    """

    pieces: list[bytes]
    probabilities: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load the pieces and their probabilities from a SentencePiece model file.

    Unigram model scores are log probabilities. BPE model scores only rank the pieces, so they are
    converted to probabilities using Zipf's law. Pieces without a score get the minimum score.
    """
    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))

    log_weights = {bytes([byte]): scores.min() for byte in range(256)}
    for piece, score in zip(model.id_to_piece(ids), scores):
        if "▁" not in piece[1:]:
            log_weights[piece.replace("▁", " ").encode()] = score
    log_weights[b""] = scores.min()
    probabilities = np.exp(list(log_weights.values()))
    return Vocabulary(list(log_weights), probabilities / probabilities.sum())


class PieceTrie:
    """Byte-level trie of pieces. Node 0 is the root; ``moves[i - 1]`` leads to node ``i``."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[: size + 1] for piece in pieces for size in range(len(piece))}
        )
        node_ids = {prefix: i for i, prefix in enumerate([b"", *prefixes])}
        self.moves = pa.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in pieces]] = range(len(pieces))


class Lattice:
    """Segmentation lattice with a node at each byte boundary and an edge for each matching piece.

    Edges are grouped by their end offset within the word, so each step of the forward or backward
    pass is vectorized across all words.
    """

    def __init__(self, words: list[bytes], trie: PieceTrie):
        # No piece contains a newline after its first byte, so matches cannot cross word boundaries.
        data = np.frombuffer(b" " + b"\n ".join(words) + b"\n", np.uint8)
        self.nodes_per_word = np.fromiter(map(len, words), np.int64) + 2
        self.last = np.cumsum(self.nodes_per_word) - 1
        self.first = self.last + 1 - self.nodes_per_word

        edges = []
        start = end = np.flatnonzero(data != ord("\n"))
        state = np.zeros(len(start), np.int64)
        while len(start):
            transition = (
                pc.index_in(state * 256 + data[end], trie.moves)
                .fill_null(-1)
                .to_numpy()
            )
            valid = (transition >= 0) & (data[end] != ord("\n"))
            start = start[valid]
            end = end[valid] + 1
            state = transition[valid].astype(np.int64) + 1
            piece_ids = trie.piece_at[state]
            edges.append(np.stack([start, end, piece_ids])[:, piece_ids >= 0])

        edges = np.hstack(edges)
        depth = (np.arange(len(data)) - np.repeat(self.first, self.nodes_per_word))[
            edges[1]
        ]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self.start, self.end, self.piece = edges[:, order]
        self.steps = np.cumsum(np.bincount(depth))

    def _sum_paths(self, log_weights: np.ndarray, forward: bool) -> np.ndarray:
        """Run a forward or backward pass and return the log of each node's total path weight."""
        source, target = (self.start, self.end) if forward else (self.end, self.start)
        edge_weights = log_weights[self.piece]
        log_sums = np.full(self.last[-1] + 1, -np.inf)
        log_sums[self.first if forward else self.last] = 0
        for step in range(1, len(self.steps))[:: 1 if forward else -1]:
            edges = slice(self.steps[step - 1], self.steps[step])
            np.logaddexp.at(
                log_sums, target[edges], log_sums[source[edges]] + edge_weights[edges]
            )
        return log_sums

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        return self._sum_paths(log_weights, forward=True)[self.last]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        log_alpha = self._sum_paths(log_weights, forward=True)
        log_beta = self._sum_paths(log_weights, forward=False)
        log_beta += np.repeat(
            np.log(word_counts) - log_alpha[self.last], self.nodes_per_word
        )
        edge_counts = np.exp(
            log_alpha[self.start] + log_weights[self.piece] + log_beta[self.end]
        )
        return np.bincount(self.piece, edge_counts, len(log_weights))
