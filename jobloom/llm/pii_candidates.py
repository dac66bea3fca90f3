"""Extract candidate PII spans from text and apply the labelers that vote on them.

All patterns are possessive or anchored at the start of a run, so they match in linear time and avoid stack
overflows on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    translate,
    when,
)

from jobloom.functions.columns import let
from jobloom.llm.expressions import build_struct, prefix_scan

CONTEXT_CHARACTERS = 40


def _build_alternation(entries: str) -> str:
    return "(?:" + "|".join(map(re.escape, entries.split())) + ")"


# Gazetteers: common top-level domains, country calling codes, IBAN country codes, API key prefixes,
# honorifics, given names and surnames.
TOP_LEVEL_DOMAINS = "com org net edu gov info io co us uk ca au de fr es it nl ch at be pl ru br mx in cn jp vn"
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 62 65 81 82 84 86 90 91"
IBAN_COUNTRIES = "AE AT BE BG BR CH CZ DE DK ES FI FR GB GR HR HU IE IT LU NL NO PL PT RO SA SE SK TR UA"
API_KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- eyJ"
)
HONORIFICS = "Mr Mr. Mrs Mrs. Ms Ms. Mx Mx. Dr Dr. Prof Prof. Herr Frau Madame Monsieur Señor Señora"
GIVEN_NAMES = (
    "Alice Ana Andrew Anna Barbara Camille Carlos Carmen Charles Daniel David Elizabeth Emily Emma Hans James Jane "
    "Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Lukas Maria Marie Mary María Michael "
    "Mohammed Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas Ursula William"
)
SURNAMES = (
    "Anderson Becker Bernard Brown Chen Davis Doe Dubois Fernández Fischer Garcia García González Johnson Jones Kim "
    "Lee López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Rodriguez Schmidt Schneider Singh Smith "
    "Taylor Tran Wagner Wang Weber Williams Wilson"
)
# Suffixes indicating that a name refers to an object, place or organisation.
NON_PERSON_SUFFIXES = (
    "License Licence Street Avenue Road Square Bridge River Lake Bay Island Valley Park County City Airport Station "
    "University College School Institute Museum Hospital Foundation Company Inc Ltd Support Service Services Team Sales"
)
# Keywords indicating that the following number or code is not PII.
NON_PII_KEYWORDS = (
    "version release build revision commit checksum digest hash md5 sha sha1 sha256 uuid isbn doi sku ean order "
    "invoice tracking serial part model section chapter timestamp"
)


@dataclass(frozen=True)
class PiiType:
    """Labeler patterns and context keywords for one PII type. A labeler abstains if its pattern is not set."""

    name: str
    cues: str
    well_formed: str | None = None
    known_start: str | None = None
    known_end: str | None = None
    placeholder: str | None = None
    introduction: str | None = None
    unknown_start_vote: int = 0


_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_IPV6 = (
    f"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}+:(?::{_HEXTET}){{1,5}}+)"
)
_REPEATED_DIGIT = r"^[^0-9]*+([0-9])(?:[^0-9]*+\1)++$"
_YEARS_OR_ROUND_NUMBERS = (
    r"^(?:(?:1[5-9][0-9]{2}|20[0-9]{2}|[0-9]{2}00)(?:[ -]|$)){2,4}$"
)
_DATE = r"(?:(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)[0-9]{2})\b"

EMAIL = PiiType(
    "email",
    "email e-mail mail mailto contact write courriel correo",
    well_formed=r"^[A-Za-z0-9].{4,252}[A-Za-z]$",
    known_end=rf"(?i)\b{_build_alternation(TOP_LEVEL_DOMAINS)}$",
    placeholder=r"(?i)^(?:no-?reply|user|username|name|you)\b",
)
IP = PiiType(
    "ip",
    "ip address host client server login connection",
    well_formed=rf"^(?:{_OCTET}(?:\.{_OCTET}){{3}}|(?=[23Ff][^:]{{3}}){_IPV6})$",
    placeholder=r"^(?:127\.|0\.0\.0\.0$|255\.255\.)",
)
CARD = PiiType(
    "card",
    "card visa mastercard amex credit debit karte carte tarjeta",
    well_formed=(
        f"(?!{_YEARS_OR_ROUND_NUMBERS})"
        r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})$"
    ),
    known_start=r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65).{11,22}$",
    placeholder=f"{_REPEATED_DIGIT}|{_YEARS_OR_ROUND_NUMBERS}",
)
PHONE = PiiType(
    "phone",
    "phone telephone tel call mobile cell fax whatsapp telefon téléphone teléfono",
    well_formed=r"^\+?(?:[ ().-]{0,2}+[0-9]){8,15}+$",
    known_start=rf"^\+{_build_alternation(CALLING_CODES)}.{{6,20}}$",
    placeholder=_REPEATED_DIGIT,
    introduction=r"(?i)\b(?:tel|phone|fax)[.:]++ ?$",
)
NATIONAL_ID = PiiType(
    "national_id",
    "ssn social security taxpayer",
    well_formed=r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    placeholder=_REPEATED_DIGIT,
)
BANK_ACCOUNT = PiiType(
    "bank_account",
    "iban account transfer konto compte cuenta",
    well_formed=r"^(?=.*[0-9 ]{8})(?: ?[A-Z0-9]){15,34}+$",
    known_start=f"^{_build_alternation(IBAN_COUNTRIES)}",
    introduction=r"\bIBAN:? ?$",
    unknown_start_vote=-1,
)
SECRET = PiiType(
    "secret",
    "token secret password passwd key apikey bearer authorization credential",
    known_start=f"^{_build_alternation(API_KEY_PREFIXES)}",
    placeholder=r"(?i)example|xxxx|your|changeme",
)
NAME = PiiType(
    "name",
    "mr mrs ms dr prof dear name signed sincerely herr frau madame monsieur señor señora",
    known_start=f"^{_build_alternation(GIVEN_NAMES)} ",
    known_end=f" {_build_alternation(SURNAMES)}$",
    placeholder=f" {_build_alternation(NON_PERSON_SUFFIXES)}$",
    introduction=(
        rf"\b(?:{_build_alternation(HONORIFICS)}|[Mm]y name is|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo"
        r"|[Pp]lease contact|[Rr]egards,|[Ss]incerely,)\s$"
    ),
    unknown_start_vote=-1,
)
KINDS = (EMAIL, IP, CARD, PHONE, NATIONAL_ID, BANK_ACCOUNT, SECRET, NAME)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


@dataclass(frozen=True)
class CandidateFinder:
    """Regex for candidates of one PII type. A match that passes the ``proof`` validator is PII regardless of votes."""

    kind: PiiType
    pattern: str
    proof: Callable[[Column], Column] = lambda value: lit(False)


_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NAME_PREFIXES = _build_alternation(
    f"{HONORIFICS} Dear Hello Hi Contact Call Ask Thanks The"
)
_AFTER_PHONE_CUE = rf"(?<=(?iu:\b{_build_alternation(PHONE.cues)})[.:]{{0,2}} ?)"

# Finders keyed by a cheap prefilter regex. A text that fails the prefilter cannot match any finder in the group.
FINDERS = {
    "@": [
        CandidateFinder(
            EMAIL,
            _LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda value: lit(True),
        )
    ],
    r"[\[(]at[\])]": [
        CandidateFinder(
            EMAIL,
            _LOCAL_PART
            + r" ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++){1,8}+",
        )
    ],
    "[0-9]": [
        CandidateFinder(
            IP,
            r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
            lambda value: value.rlike(rf"^(?:0*{_OCTET}(?:\.|$)){{4}}$"),
        ),
        CandidateFinder(CARD, r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number),
        CandidateFinder(
            CARD,
            r"(?<![0-9])[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        ),
        CandidateFinder(
            PHONE,
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: length(_extract_digits(value)).between(8, 15),
        ),
        CandidateFinder(
            PHONE,
            r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        ),
        CandidateFinder(
            PHONE,
            rf"(?=0)(?!{_DATE}){_AFTER_PHONE_CUE}0[1-9](?:[ ./-]?[0-9]){{6,11}}+(?![0-9])",
        ),
        CandidateFinder(IP, rf"(?<![\w:]){_IPV6}(?![\w:])"),
        CandidateFinder(
            BANK_ACCOUNT,
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}[0-9])?(?!\w)",
        ),
        CandidateFinder(
            NATIONAL_ID, r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
        ),
        CandidateFinder(
            SECRET, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
        ),
        CandidateFinder(
            SECRET,
            rf"""(?<=[=:][ "']{{0,2}})(?!{_DATE})(?=[^\s"',;=:0-9]*+[0-9])[^\s"',;=:]{{6,}}+""",
        ),
    ],
    r"\p{Ll} \p{Lu}": [
        CandidateFinder(
            NAME,
            rf"(?<!\p{{L}})(?!{_NAME_PREFIXES} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+",
        )
    ],
    rf" \p{{Lu}}(?<=\b{_build_alternation(HONORIFICS)} .)": [
        CandidateFinder(
            NAME,
            rf"(?<=\b{_build_alternation(HONORIFICS)} )(?!{_NAME_PREFIXES} ){_CAPITALISED}(?:-{_CAPITALISED})?+(?! \p{{Lu}})",
        )
    ],
}

# Type-specific and shared labelers, each mapped to its prior reliability (its assumed accuracy before any
# votes are observed).
_KIND_SPECIFIC_LABELERS = {
    "shape": 0.8,
    "known_start": 0.85,
    "known_end": 0.85,
    "placeholder": 0.98,
    "cue": 0.9,
    "introduced": 0.98,
}
_SHARED_LABELERS = {
    "proof": 0.99,
    "stands_alone": 0.98,
    "impersonal_cue": 0.98,
    "check_digit": 0.7,
}
LABELERS = _KIND_SPECIFIC_LABELERS | _SHARED_LABELERS
EXTRA_FEATURES = ("length", "has_separator", "assigned")


def _regex_vote(
    text: Column, pattern: str | None, match_vote: int, no_match_vote: int = 0
) -> Column:
    return (
        when(text.rlike(pattern), match_vote).otherwise(no_match_vote)
        if pattern
        else lit(0)
    )


def _build_cue_pattern(cues: str, max_words_between: int) -> str:
    """Build a regex for context that ends with a cue word followed by at most ``max_words_between`` other words."""
    return rf"(?iu)(?<!\p{{L}}){_build_alternation(cues)}(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+$"


def _apply_labelers(candidate: Column) -> Column:
    """Return one vote per labeler in ``LABELERS``: 1 for PII, -1 for non-PII and 0 to abstain."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    # Any number of the right length looks like a card, so if the Luhn check fails, only context labelers may vote PII.
    fails_luhn = (
        (candidate["kind"] == KINDS.index(CARD))
        & ~candidate["proven"]
        & ~_passes_luhn(value)
    )

    def build_kind_votes(kind: PiiType) -> Column:
        votes = {
            "shape": _regex_vote(value, kind.well_formed, 1, -1),
            "known_start": _regex_vote(
                value, kind.known_start, 1, kind.unknown_start_vote
            ),
            "known_end": _regex_vote(value, kind.known_end, 1),
            "placeholder": _regex_vote(value, kind.placeholder, -1),
            "cue": _regex_vote(before, _build_cue_pattern(kind.cues, 2), 1),
            "introduced": _regex_vote(before, kind.introduction, 1),
        }
        if kind is CARD:
            votes |= {
                name: least(votes[name], (~fails_luhn).cast("int"))
                for name in ("shape", "known_start")
            }
        return when(
            candidate["kind"] == KINDS.index(kind),
            array(*(votes[name] for name in _KIND_SPECIFIC_LABELERS)),
        )

    is_partial_token = before.rlike(r"(?:[\p{L}\p{N}]|[0-9][.,])\z") | after.rlike(
        r"^(?:[\p{L}\p{N}]|[.,][0-9])"
    )
    shared_votes = {
        "proof": candidate["proven"].cast("int"),
        "stands_alone": -is_partial_token.cast("int"),
        "impersonal_cue": _regex_vote(
            before, _build_cue_pattern(NON_PII_KEYWORDS, 1), -1
        ),
        "check_digit": -fails_luhn.cast("int"),
    }
    return concat(
        coalesce(*map(build_kind_votes, KINDS)),
        array(*(shared_votes[name] for name in _SHARED_LABELERS)),
    )


def _extract_features(value: Column, before: Column) -> Column:
    """Compute ``EXTRA_FEATURES``: small integer features used by the final classifier but not by the labelers."""
    length_bucket = least(floor(log2(length(value))), lit(7)).cast("int") - 4
    return array(
        length_bucket,
        value.rlike("[ ().-]").cast("int"),
        before.rlike("[:=][ \"']*$").cast("int"),
    )


def _find_matches(finder: CandidateFinder, text: Column) -> Column:
    """Return the leftmost non-overlapping matches, or null if none. Offsets are cumulative gap and match lengths."""

    def build_candidate(values: Column, gaps: Column, end: Column, i: Column) -> Column:
        value = get(values, i)
        return build_struct(
            kind=lit(KINDS.index(finder.kind)),
            value=value,
            end=end,
            proven=finder.proof(value),
            before=right(get(gaps, i), lit(CONTEXT_CHARACTERS)),
            after=left(get(gaps, i + 1), lit(2)),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(get(gaps, i)) + length(value)),
            add,
        )
        return transform(ends, lambda end, i: build_candidate(values, gaps, end, i))

    return let(
        regexp_extract_all(text, lit(finder.pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, finder.pattern), partial(locate_matches, values)),
        ),
    )


def find_candidates(text: Column) -> Column:
    """Return all PII candidates in ``text``: ``kind`` index, ``start``, ``end``, ``proven``, ``votes`` and ``traits``."""

    def concat_non_null(arrays: list[Column]) -> Column:
        return flatten(array_compact(array(*arrays)))

    def label_candidate(candidate: Column) -> Column:
        return build_struct(
            kind=candidate["kind"],
            start=candidate["end"] - length(candidate["value"]),
            end=candidate["end"],
            proven=candidate["proven"],
            votes=_apply_labelers(candidate),
            traits=_extract_features(candidate["value"], candidate["before"]),
        )

    groups = [
        when(
            text.rlike(regex),
            concat_non_null([_find_matches(f, text) for f in FINDERS[regex]]),
        )
        for regex in FINDERS
    ]
    return transform(concat_non_null(groups), label_candidate)
