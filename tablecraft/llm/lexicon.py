"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton over a trie."""

from collections.abc import Iterable

# A term is allowed one additional edit for each of these lengths it reaches.
EDIT_LENGTH_THRESHOLDS = (5, 8)

_MAX_STATES = 50_000


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance at which a word still matches ``term``."""
    return sum(
        len(term.removesuffix("*")) >= length for length in EDIT_LENGTH_THRESHOLDS
    )


class _TrieNode:
    """Trie node whose ``budget`` is the maximum edit distance allowed by a term in its subtree."""

    __slots__ = ("budget", "children", "stem", "term")

    def __init__(self):
        self.budget = 0
        self.children = {}
        self.stem = None
        self.term = None


def _closest_match(
    candidates: Iterable[tuple[int, str | None]],
) -> tuple[int, str] | None:
    return min(
        (c for c in candidates if c[1] and c[0] <= allowed_edits(c[1])), default=None
    )


class _AutomatonState:
    """DFA state holding the trie nodes that can still match and their edit distances."""

    __slots__ = ("active", "match", "moves", "stem_match")

    def __init__(self, active: tuple):
        self.active, self.moves = active, {}
        self.match = _closest_match((edits, node.term) for node, edits in zip(*active))
        self.stem_match = _closest_match(
            (edits, node.stem) for node, edits in zip(*active)
        )


class FuzzyLexicon:
    """Lazily built DFA for the product of a lexicon trie and a Levenshtein automaton.

    Once cached, a transition costs one lookup regardless of lexicon size. A term ending in ``*``
    is a stem: it matches any word with a prefix within the allowed edit distance.
    """

    def __init__(self, terms: Iterable[str]):
        self.root = _TrieNode()
        for term in terms:
            path = [self.root]
            for char in term.removesuffix("*"):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
            if term.endswith("*"):
                path[-1].stem = term
            else:
                path[-1].term = term
        self._forget_states()

    def closest(self, word: str, exact_stems: bool = False) -> tuple[int, str] | None:
        """Return the closest match as ``(edit_distance, term)``, or None if no term matches.

        Ties are broken lexicographically.
        """
        if len(self.states) > _MAX_STATES:
            self._forget_states()
        state, matches = self.start, []
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.active:
                break
            if state.stem_match and not (exact_stems and state.stem_match[0]):
                matches.append(state.stem_match)
        if state.match:
            matches.append(state.match)
        return min(matches) if matches else None

    def misspelled_stem(self, word: str) -> str | None:
        """Return the matched prefix plus ``*`` if the best match is an inexact stem, else None."""
        match = self.closest(word)
        if not (match and match[0] and match[1].endswith("*")):
            return None
        prefixes = (word[:length] for length in range(1, len(word) + 1))
        return next(
            f"{prefix}*" for prefix in prefixes if self.closest(prefix) == match
        )

    def _forget_states(self) -> None:
        self.states = {}
        self.start = self._state([(self.root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = []
        for node, edits in zip(*state.active):
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                # Treat the character as an insertion or a substitution.
                frontier.append((node, edits + 1))
                frontier.extend((child, edits + 1) for child in node.children.values())
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for ``frontier`` and all nodes reachable from it by deletions."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
        active = tuple(zip(*sorted(min_edits.items(), key=lambda item: id(item[0]))))
        if active not in self.states:
            self.states[active] = _AutomatonState(active)
        return self.states[active]
