"""Naive single-node reference implementations used to verify the Spark jobs."""

import csv
import io
import re
import unicodedata
from difflib import SequenceMatcher
from html.parser import HTMLParser
from itertools import combinations

from jobloom.schemas import RAW_COLUMNS

csv.field_size_limit(1 << 30)


def tidy(text):
    return (
        re.sub(r"[^\S\x1c-\x1f]+", " ", unicodedata.normalize("NFC", text or "")).strip(
            " "
        )
        or None
    )


def slug(text, also_keep=""):
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return re.sub(f"[^a-z0-9{also_keep}]+", " ", unaccented.replace("đ", "d")).strip()


def extract_skills(texts, skills, aliases):
    """Return distinct skills: phrase matches (longest first), then delimited tokens with aliases resolved."""
    search_text = slug(" ".join(text or "" for text in texts), "+#./-")
    phrase_hits = [
        skill
        for skill in skills
        if re.search(rf"(?<![a-z0-9]){re.escape(skill)}(?![a-z0-9])", search_text)
    ]
    spellings = [
        slug(part, "+#./-").strip(" .-")
        for text in texts
        for part in re.split("[,;/|]", text or "")
    ]
    tokens = [aliases.get(spelling, spelling) for spelling in spellings]
    token_hits = [
        token
        for token in tokens
        if token in skills and (len(token) > 1 or token == "r")
    ]
    return list(
        dict.fromkeys(
            sorted(phrase_hits, key=lambda skill: (-len(skill), skill)) + token_hits
        )
    )


def ratio(later, earlier):
    return SequenceMatcher(None, later, earlier, autojunk=False).ratio()


def find_similar_pairs(titles):
    """Return all near-duplicate (earlier, later) title pairs within one block, in block order."""
    sorted_titles = sorted(titles, key=lambda title: title + "|")
    candidates = (
        pair
        for pair in combinations(sorted_titles, 2)
        if SequenceMatcher(None, *pair).quick_ratio() >= 0.92
    )
    return [
        (earlier, later)
        for earlier, later in candidates
        if ratio(later, earlier) >= 0.92
    ]


def map_duplicates_to_survivors(pairs, order):
    """Map each dropped duplicate to the first surviving row it matches."""
    duplicate_of = {}
    for earlier, later in sorted(
        pairs, key=lambda pair: (order(pair[1]), order(pair[0]))
    ):
        if earlier not in duplicate_of:
            duplicate_of.setdefault(later, earlier)
    return duplicate_of


def csv_table(content):
    """Parse CSV text into a header and data rows."""
    rows = [
        row
        for row in csv.reader(
            io.StringIO(
                content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline=""
            )
        )
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def loaded_records(files):
    """Return CSV records from a {file name: content} dict in load order, skipping rows with too many fields."""
    records = []
    for name in sorted(name for name in files if name.endswith(".csv")):
        header, rows = csv_table(files[name])
        for record_no, row in enumerate(rows, 1):
            if len(row) <= len(header):
                fields = dict(reversed(list(zip(header, row + [""] * len(header)))))
                values = {column: fields.get(column) or None for column in RAW_COLUMNS}
                records.append({"file_name": name, "record_no": record_no, **values})
    return records


class Node:
    """An element in a parsed HTML tree."""

    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def texts(self):
        return [node for node in self.descendants() if isinstance(node, str)]

    @property
    def text(self):
        return tidy(" ".join(self.texts()))

    def select(self, selector):
        first, _, rest = selector.partition(" ")
        tag, _, class_name = first.partition(".")
        elements = [node for node in self.descendants() if isinstance(node, Node)]
        matches = [
            e
            for e in elements
            if tag in ("", e.tag)
            and class_name in ("", *e.attributes.get("class", "").split())
        ]
        return (
            [
                e
                for e in elements
                if any(e in ancestor.select(rest) for ancestor in matches)
            ]
            if rest
            else matches
        )

    def text_of(self, selector):
        return next((element.text for element in self.select(selector)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.current = node

    def handle_endtag(self, tag):
        if tag == self.current.tag:
            self.current = self.current.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse_page(markup):
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.root
