"""Brute-force reference implementations of the corpus operators, written to be easy to verify."""

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import groupby

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from jobloom.llm.fragments import SPLIT_PATTERN


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def get_url_verdict(url, rules):
    """Return the URL's host, path, matching rule and verdict, given (host, path, verdict) rules."""
    _, separator, rest = (url or "").partition("://")
    host, slash, path = (
        re.split("[?#]", rest)[0].partition("/") if separator else ("", "", "")
    )
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if (host == rule_host or host.endswith("." + rule_host))
        and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def validate_packing_and_get_padding_ratio(pieces, ids_by_document, window):
    """Assert that the pieces cover each (doc_id, ids) in order and pack without gaps, then return the padding ratio."""
    pieces = sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
    lengths = defaultdict(int)
    piece_iter = iter(pieces)
    for piece in pieces:
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    for doc_id, ids in ids_by_document:
        start = 0
        while start < len(ids):
            piece = next(piece_iter)
            assert (piece["doc_id"], piece["start"], piece["doc_tokens"]) == (
                doc_id,
                start,
                len(ids),
            )
            assert piece["ids_crc32"] == zlib.crc32(
                np.array(ids[start : start + piece["length"]], "<u4").tobytes()
            )
            start += piece["length"]
        assert start == len(ids)
    assert next(piece_iter, None) is None and max(lengths.values()) <= window
    return sum(
        window - length for length in lengths.values() if length.bit_count() != 1
    ) / sum(lengths.values())


def _extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _is_luhn_valid(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_validated_pii_spans(text):
    """Return (kind, start, end) for each PII match that passes validation, grouped by kind and ordered by start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def top_k(vectors, queries, k):
    """Return the top k matches per query by exhaustive dot-product search over lists of (vec_id, vector)."""
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            rows.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return rows


def simhash(text):
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_component_min_ids(ids, fingerprints, radius):
    """Return the smallest id in each unsigned fingerprint's connected component, using all-pairs comparison."""
    ids = np.array(ids)
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.zeros(len(ids), int)
    visited = np.zeros(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [] if visited[start] else [start]
        while frontier:
            neighbours = np.flatnonzero(
                ~visited
                & (
                    np.bitwise_count(fingerprints ^ fingerprints[frontier.pop()])
                    <= radius
                )
            )
            visited[neighbours], labels[neighbours] = True, ids[start]
            frontier += neighbours.tolist()
    return labels.tolist()


def word_pairs(text):
    negation_pattern = r"(not|n['’]t|never|no longer) (licensed|released|distributed|available) under.*?(?=[.!?;]\s| [-–—] |$)"
    words = re.findall(
        r"[^\W_]+",
        re.sub(
            rf"(?m)https?://\S+|{negation_pattern}",
            " ",
            text.lower().replace("licenc", "licens"),
        ),
    )
    return set(zip(words, words[1:])) or {tuple(words)}


def score_licenses(text, templates, threshold):
    """Return the best Dice coefficient per license, given (license, bigrams) templates, without pruning."""
    text, scores = text or "", {}
    separators = (r"\n(?:[^\w\n]|_)*\n", r"\n", r"(?<=[.!?;])\s+| [-–—] |\n")
    vocabulary = set().union(*(template_bigrams for _, template_bigrams in templates))
    line_groups = groupby(
        text.split("\n"),
        lambda line: len(word_pairs(line) & vocabulary) >= len(word_pairs(line)) // 2,
    )
    passages = [
        " ".join(lines) for is_license_like, lines in line_groups if is_license_like
    ]
    spdx_ids = re.findall(
        r"[\w.-]+", " ".join(re.findall("SPDX-License-Identifier:(.*)", text)), re.ASCII
    )
    passages += [f"SPDX-License-Identifier: {identifier}" for identifier in spdx_ids]
    for bigrams in map(
        word_pairs,
        {
            text,
            *passages,
            *(part for separator in separators for part in re.split(separator, text)),
        },
    ):
        neg_dice, _, name = min(
            (
                -2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams)),
                -len(bigrams & template_bigrams),
                name,
            )
            for name, template_bigrams in templates
        )
        if -neg_dice >= threshold:
            scores[name] = max(scores.get(name, 0), -neg_dice)
    return scores


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def group_spelling_variants(counts):
    """Group spelling variants by enumerating every single-character deletion and wildcard substitution."""
    neighbours = {word: set() for word in counts}
    words_by_pattern = {}
    for word in counts:
        for i in range(len(word)):
            words_by_pattern.setdefault((word[:i], word[i + 1 :]), set()).add(word)
    for (prefix, suffix), words in words_by_pattern.items():
        for word in words:
            neighbours[word] |= words - {word}
            if prefix + suffix in counts:
                neighbours[word].add(prefix + suffix)
                neighbours[prefix + suffix].add(word)

    def get_preferred_form(word):
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        return (
            most_frequent if counts.get(most_frequent, 0) >= 10 * counts[word] else None
        )

    def find_root(word):
        return (
            word
            if get_preferred_form(word) is None
            else find_root(get_preferred_form(word))
        )

    return [
        dict(
            word=word,
            form=get_preferred_form(word),
            root=find_root(word),
            n=n,
            n_near=len(neighbours[word]),
            form_n=counts.get(get_preferred_form(word)),
        )
        for word, n in counts.items()
    ]
