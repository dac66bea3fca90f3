"""Classify words as exact, misspelled or obfuscated matches of lexicon terms, filtering out common false positives."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from jobloom.llm.lexicon import MAX_EDITS, STEM_MARKER, FuzzyLexicon, Match, passes_for

# Match types 0 to MAX_EDITS are edit distances; the last type marks an obfuscated spelling.
OBFUSCATED = MAX_EDITS + 1
NUM_MATCH_TYPES = OBFUSCATED + 1

# Allowlist of English, German and French words and names within one or two edits of a common insult.
COMMON_WORDS = frozenset(
    "apathetic banker batch birch blown boron botch brash bucking bustard butch canker closer crash cretan crown "
    "digesting discussing disguising disputing disrupting distrusting ditch ducking empathetic fitch flown hanker "
    "hitch idiom itch laser leser loger loner looser lose losen loses louer lover lower löser mitch moon moran mormon "
    "morn morton mucking myron pitch poser pucker rash rucker skinhead sucker sucking tanker thrash trish tucker "
    "tucking wacker walker wander witch wordless worthiness zucker".split()
)

_REPEATED_CHARS = re.compile(r"(.)\1\1++")
_FILLER = re.compile(r"^[@$]|[ .-]")
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 32


def _normalized_forms(word: str) -> dict[str, None]:
    """Return the word, then its forms with separators and a leading @ or $ removed and repeated characters collapsed."""
    stripped = _FILLER.sub("", word)
    return dict.fromkeys(
        [
            word,
            _REPEATED_CHARS.sub(r"\1", stripped),
            _REPEATED_CHARS.sub(r"\1\1", stripped),
        ]
    )


class SpellingMatcher(dict):
    """Cached mapping from a lowercase word to its ``(term index, match type)``, or None if no term matches.

    Many common words differ from a term in the first letter, so an edit there is allowed only if it is the only edit.
    Words in ``allowlist`` can only match exactly.
    """

    def __init__(self, terms: Sequence[str], allowlist: Collection[str] = COMMON_WORDS):
        super().__init__()
        self._terms = terms
        self._ordinary = allowlist
        self._lexicon = FuzzyLexicon(terms)

    def _nearest(self, word: str) -> Match | None:
        best_match, min_edits = None, MAX_EDITS + 1
        for form in _normalized_forms(word):
            if match := self._lexicon[form]:
                term_index, edits = match
                term = self._terms[term_index].removesuffix(STEM_MARKER)
                is_rejected = edits == MAX_EDITS and not passes_for(form[0], term[0])
                is_exact = form == word and word.startswith(term)
                if edits < min_edits and not is_rejected:
                    best_match = (term_index, edits or OBFUSCATED * (not is_exact))
                    min_edits = edits
        requires_exact_match = word in self._ordinary or not any(map(str.isalpha, word))
        return (
            None
            if best_match and best_match[1] and requires_exact_match
            else best_match
        )

    def __missing__(self, word: str) -> Match | None:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        may_match = (
            self._lexicon[word] or not word.isalnum() or _REPEATED_CHARS.search(word)
        )
        best_match = self._nearest(word) if may_match else None
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = best_match
        return best_match
