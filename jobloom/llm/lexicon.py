"""Fuzzy lexicon lookup that tolerates misspellings."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from jobloom.operators.workers import remembering

# A term ending in this marker is a stem: it matches any word with that prefix.
STEM_MARKER = "…"
# Wildcard in an input word that matches any single letter.
MASK = "*"
MAX_EDITS = 2
# Maps Latin letters to visually similar digits, symbols, and Cyrillic and Greek letters.
HOMOGLYPHS = {
    **{
        "a": "4@аα",
        "b": "8",
        "c": "с",
        "e": "3еε",
        "h": "н",
        "i": "1!іι",
        "j": "ј",
        "k": "кκ",
        "l": "1",
        "m": "м",
    },
    **{
        "o": "0оο",
        "p": "рρ",
        "s": "5$ѕ",
        "t": "7тτ",
        "u": "υ",
        "v": "ν",
        "x": "х",
        "y": "у",
    },
}
# The cache of states and transitions is cleared when it exceeds this size, then rebuilt on demand.
_MEMO_ENTRIES = 400_000

Match = tuple[int, int]
# A pending transposition: the expected next letter, and the resulting trie node and edit count.
Transposition = tuple[str, int, int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for stems and up to four letters, 1 for up to seven, otherwise 2."""
    return (
        0
        if term.endswith(STEM_MARKER) or len(term) <= 4
        else 1 if len(term) < 8 else MAX_EDITS
    )


@remembering
def passes_for(character: str, letter: str) -> bool:
    """Return whether ``character`` is ``letter``, an accented form or homoglyph of it, or the wildcard."""
    unaccented = unicodedata.normalize("NFD", character)[0]
    return (
        letter in (character, unaccented)
        or character in HOMOGLYPHS.get(letter, "") + MASK
    )


class _State(dict):
    """An automaton state, stored as a mapping from input character to next state."""

    __slots__ = ("reached", "swaps", "match")


class FuzzyLexicon:
    """Maps a lowercase word to the matching term's index and edit distance, or to None if no term matches.

    An edit is an insertion, deletion, substitution or adjacent transposition. ``passes_for`` matches cost no edits.

    Lookups traverse the intersection of a trie of the terms with a Levenshtein automaton. A state is the set of
    trie nodes reachable from the input so far, each with its minimum edit count. States are built lazily and
    cached, so a lookup costs one step per character regardless of lexicon size. Matches are ranked by fewest
    edits, then whole words before stems, then longest term, then lowest term index.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms = terms
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._ending: dict[int, int] = {}
        for index, term in enumerate(terms):
            self._ending.setdefault(self._insert(term), index)
        self._stem_ends = {
            node
            for node, index in self._ending.items()
            if terms[index].endswith(STEM_MARKER)
        }
        self._forget_states()

    def _insert(self, term: str) -> int:
        path = [0]
        for character in term:
            path.append(
                self._children[path[-1]].setdefault(character, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._budgets.append(0)
        for node in path:
            self._budgets[node] = max(self._budgets[node], allowed_edits(term))
        return path[-1]

    def _forget_states(self) -> None:
        self._states: dict[
            tuple[frozenset[Match], frozenset[Transposition]], _State
        ] = {}
        self._stored = 0
        self._start = self._state([(0, 0)])

    def _state(
        self,
        frontier: list[Match],
        transpositions: frozenset[Transposition] = frozenset(),
    ) -> _State:
        """Get or create the state for these nodes and those reachable from them by deleting letters of a term."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= self._budgets[node] and edits < min_edits.get(
                node, MAX_EDITS + 1
            ):
                min_edits[node] = edits
                frontier += [
                    (child, edits + (letter != STEM_MARKER))
                    for letter, child in self._children[node].items()
                ]
        key = frozenset(min_edits.items()), transpositions
        if key not in self._states:
            state = self._states[key] = _State()
            candidates = (
                (self._ending[node], edits)
                for node, edits in min_edits.items()
                if node in self._ending
            )
            matches = [
                (index, edits)
                for index, edits in candidates
                if edits <= allowed_edits(self._terms[index])
            ]
            state.reached, state.swaps = key
            state.match = min(matches, key=self._precedence, default=None)
            self._stored += len(min_edits) + len(transpositions)
        return self._states[key]

    def _precedence(self, match: Match) -> tuple:
        term = self._terms[match[0]]
        return match[1], term.endswith(STEM_MARKER), -len(term), match[0]

    def _step(self, state: _State, character: str) -> _State:
        """Consume a character as an insertion (free after a stem), match, substitution or transposition."""
        frontier = [
            (node, edits + (node not in self._stem_ends))
            for node, edits in state.reached
        ]
        frontier += [
            (node, edits)
            for expected, node, edits in state.swaps
            if expected == character
        ]
        transpositions = []
        for node, edits in state.reached:
            for letter, child in self._children[node].items():
                frontier.append((child, edits + (not passes_for(character, letter))))
                if (
                    grandchild := self._children[child].get(character)
                ) and edits < self._budgets[grandchild]:
                    transpositions.append((letter, grandchild, edits + 1))
        self._stored += 1
        return self._state(frontier, frozenset(transpositions))

    def __getitem__(self, word: str) -> Match | None:
        if self._stored > _MEMO_ENTRIES:
            self._forget_states()
        state = self._start
        for character in word:
            if character not in state:
                state[character] = self._step(state, character)
            state = state[character]
            if not state.reached:
                break
        return state.match
