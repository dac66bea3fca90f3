"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.llm.batches import map_slices
from jobloom.llm.expressions import (
    valid_utf8_text,
    temp_column_name,
    with_struct_fields,
)
from jobloom.llm.lexicon import MAX_EDITS
from jobloom.llm.logistic import sigmoid
from jobloom.llm.spellings import COMMON_WORDS, NUM_MATCH_TYPES, SpellingMatcher
from jobloom.operators.workers import cache_per_worker

# Common English insults. Additional terms, including those in other languages, are learned from labels.
SEED_TERMS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dickhead",
        "dumbass",
        "fuck",
        "fucker",
        "fucking",
        "idiot",
    ),
    *(
        "imbecile",
        "jackass",
        "loser",
        "moron",
        "motherfucker",
        "scum",
        "scumbag",
        "shithead",
        "stupid",
        "wanker",
    ),
)
# Cues that a term is directed at the reader, or is being reported or discussed, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur dich dir dein deine toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called calling quote quoted quoting reported "
    "sagte schrieb nannte écrit traité dijo escribió llamó".split()
)
# Nouns that mark a term as mentioned rather than used. Ignored after a second-person word, where they refer to the reader.
MENTION_WORDS = frozenset("word term phrase slur insult wort mot palabra".split())
# Multipliers for a match that is quoted, near a reported-speech word or, if neither, near a second-person word.
CONTEXT_WEIGHTS = (0.2, 0.4, 1.5)
CONTEXT_WORDS = 5
PASSAGE_WORDS = 200
# Prior confidence for exact, one-edit, two-edit and obfuscated matches. Training refines these values.
CONFIDENCE_BY_MATCH_TYPE = (0.9, 0.7, 0.4, 0.8)
# Coefficients of the untrained model: intercept, maximum passage score, match density, and the fractions of quoted,
# reported and second-person matches.
DEFAULT_COEFFICIENTS = (-4.0, 4.0, 3.0, 0.0, 0.0, 0.0)
THRESHOLD = 0.7

# Opening and closing quote characters, mapped to their quote style. A leading > quotes the rest of the line.
_OPENING_QUOTES = {**dict.fromkeys('"“”„«»', "double"), "‘": "single", ">": "line"}
_CLOSING_QUOTES = {
    **dict.fromkeys('"“”„«»', "double"),
    "’": "single",
    "'": "single",
    "\n": "line",
}
_QUOTE_MARKS = frozenset(_OPENING_QUOTES | _CLOSING_QUOTES)
_OPENING_APOSTROPHE = re.compile(r"'(?<!\w')(?=\w)")
# The soft hyphen and zero-width characters.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
_SPACED_LETTERS = "|".join(rf"(?:[{gap}][^\W_]\b){{3,}}+" for gap in " .-")
_PLAIN_WORD = r"[^\W_]{2,}+(?![*@$!])"
_ANY_WORD = rf"[@$]?[^\W_](?:{_SPACED_LETTERS}|[^\W_]*+(?:(?:\*++|[@$!])[^\W_]++)*+)"
# Fast path: skipping common separators and trying a plain word first yields the same tokens much faster.
_TOKEN = re.compile(
    rf"""[ .,]{{0,2}}+({_PLAIN_WORD}|{_ANY_WORD}|["“”„«»‘\n]|['’](?!\w)|^>)""",
    re.MULTILINE,
)

_MATCH_STRUCT = pa.struct({"match": pa.int32(), "variant": pa.string()})
_FEATURES_STRUCT = pa.struct(
    {"matches": pa.list_(_MATCH_STRUCT), "features": pa.list_(pa.float64())}
)
_SCORE_STRUCT = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, quote marks and newlines. A masked or spaced-out word is a single token."""
    normalized = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text).lower())
    return _TOKEN.findall(_OPENING_APOSTROPHE.sub("‘", normalized))


def extract_distinct_words(text: str) -> set[str]:
    """Return the distinct tokens from ``tokenize``, excluding quote marks and newlines."""
    return set(tokenize(text)) - _QUOTE_MARKS


def _find_quoted_positions(tokens: list[str]) -> set[int]:
    """Return the positions of tokens inside quotations of any length that open and close on the same line."""
    quoted_positions, open_quotes = set(), {}
    for pos, mark in (
        (pos, token)
        for pos, token in enumerate((*tokens, "\n"))
        if token in _QUOTE_MARKS
    ):
        start = open_quotes.pop(_CLOSING_QUOTES.get(mark), None)
        if start is not None:
            quoted_positions.update(range(start, pos))
        elif mark in _OPENING_QUOTES:
            open_quotes[_OPENING_QUOTES[mark]] = pos
        if mark == "\n":
            open_quotes.clear()
    return quoted_positions


def _get_context_flags(
    tokens: list[str], pos: int, quoted: bool
) -> tuple[bool, bool, bool]:
    """Return whether the match at ``pos`` is quoted, is reported speech, and is directed at the reader."""
    window = tokens[max(0, pos - CONTEXT_WORDS) : pos + CONTEXT_WORDS + 1]
    mentioned = any(
        word in MENTION_WORDS and prev not in SECOND_PERSON_WORDS
        for prev, word in pairwise(["", *window])
    )
    reported = mentioned or not REPORTED_SPEECH_WORDS.isdisjoint(window)
    return (
        quoted,
        reported,
        not (quoted or reported or SECOND_PERSON_WORDS.isdisjoint(window)),
    )


class _LexiconMatcher:
    """Per-worker matching automaton for one model. A match ID encodes the term index and the match type."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._trust = model.trust.ravel().tolist()
        self._spellings = SpellingMatcher(model.terms, model.ordinary_words)

    def read(self, text: str) -> dict:
        tokens = tokenize(text)
        lookups = list(map(self._spellings.__getitem__, tokens))
        match_ids = {
            pos: lookups[pos][0] * NUM_MATCH_TYPES + lookups[pos][1]
            for pos in compress(count(), lookups)
        }
        positions = [pos for pos, match in match_ids.items() if self._trust[match]]
        max_passage_score = 0.0
        density = 0.0
        context_fractions = [0.0] * len(CONTEXT_WEIGHTS)
        if positions:
            # A token at the maximum edit distance may be an unrelated word, and repetition is no evidence of a typo.
            max_edit_counts = Counter(
                tokens[pos] for pos in positions if lookups[pos][1] == MAX_EDITS
            )
            confidences = np.array(
                [
                    self._trust[match_ids[pos]] / max_edit_counts.get(tokens[pos], 1)
                    for pos in positions
                ]
            )
            quoted_positions = _find_quoted_positions(tokens)
            contexts = np.array(
                [
                    _get_context_flags(tokens, pos, pos in quoted_positions)
                    for pos in positions
                ]
            )
            totals = np.cumsum(
                [0, *confidences * np.where(contexts, CONTEXT_WEIGHTS, 1).prod(axis=1)]
            )
            max_passage_score = np.max(
                totals[np.searchsorted(positions, np.add(positions, PASSAGE_WORDS))]
                - totals[:-1]
            )
            density = 100 * totals[-1] / (len(tokens) + 50)
            context_fractions = confidences @ contexts / (confidences.sum() + 1)
        matches = dict.fromkeys(
            (match, tokens[pos] if match % NUM_MATCH_TYPES else None)
            for pos, match in match_ids.items()
        )
        return {
            "matches": list(matches),
            "features": [
                1.0,
                np.log1p(max_passage_score),
                np.log1p(density),
                *context_fractions,
            ],
        }

    def rate(self, text: str) -> dict:
        extracted = self.read(text)
        terms = {
            self._model.terms[match // NUM_MATCH_TYPES]
            for match, _ in extracted["matches"]
            if self._trust[match]
        }
        return {
            "score": round(
                sigmoid(self._model.coefficients @ extracted["features"]), 6
            ),
            "terms": sorted(terms),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with a confidence (``trust``, 0 to 1) per term and match type, plus a logistic calibration.

    Each match contributes its confidence times its context weight. The score increases with the highest passage
    total, so abuse is detected anywhere in a long text, and with the average contribution per token.
    Training adjusts the effect of each context. The ``ordinary_words`` are never treated as misspelled terms.
    """

    terms: tuple[str, ...]
    trust: np.ndarray
    coefficients: np.ndarray
    ordinary_words: frozenset[str] = COMMON_WORDS

    @classmethod
    def from_terms(cls, terms: tuple[str, ...] = SEED_TERMS) -> ToxicityModel:
        """Build an untrained model from lowercase words and stems."""
        return cls(
            terms,
            np.tile(CONFIDENCE_BY_MATCH_TYPE, (len(terms), 1)),
            np.array(DEFAULT_COEFFICIENTS),
        )

    def _per_text(
        self,
        spark: SparkSession,
        method: Callable[[_LexiconMatcher, str], dict],
        return_type: pa.DataType,
    ) -> Column:
        def process_batch(matcher: _LexiconMatcher, texts: pa.Array) -> pa.Array:
            return pa.array(
                [method(matcher, text.as_py()) for text in texts], return_type
            )

        return map_slices(
            valid_utf8_text(),
            cache_per_worker(spark, lambda: _LexiconMatcher(self)),
            process_batch,
            return_type,
        )

    def read(self, documents: DataFrame) -> DataFrame:
        """Add the ``features`` and distinct ``matches`` used for training.

        Each match holds an index into the flattened ``trust`` array and, for inexact matches, the spelling ``variant``.
        """
        return with_struct_fields(
            documents,
            self._per_text(
                documents.sparkSession, _LexiconMatcher.read, _FEATURES_STRUCT
            ),
        )

    def rate(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and the lexicon ``terms`` that contributed to it.

        The score depends only on the full text, so duplicate rows score the same. Null and empty texts get the low
        score of a text with no matches. Empty input gives empty output. Existing columns with these names are replaced.
        """
        return with_struct_fields(
            documents,
            self._per_text(documents.sparkSession, _LexiconMatcher.rate, _SCORE_STRUCT),
        )

    def keep_civil(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns regardless of their names."""
        result_col = temp_column_name()
        scored = documents.withColumn(
            result_col,
            self._per_text(documents.sparkSession, _LexiconMatcher.rate, _SCORE_STRUCT),
        )
        return scored.filter(col(result_col)["score"] < threshold).drop(result_col)
