"""Parse a web page into a flat list of text blocks with shallow features for boilerplate detection.

The features are those of Kohlschütter, Fankhauser and Nejdl ("Boilerplate detection using shallow text features",
2010): the word count and link density of a block and its neighbors. Additional features come from the enclosing
markup, since ads and user comments can be indistinguishable from article paragraphs by text alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from jobloom.operators.workers import remembering

# Elements that contain code or non-content markup. Everything up to the end tag is skipped.
RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
# Elements whose content is not rendered as page text.
HIDDEN_TAGS = frozenset(
    "template svg select datalist button object canvas audio video rp".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
AUTO_CLOSE_TAGS = frozenset("a p li dd dt td th tr option".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer header menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adbox adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline
    comment commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot
    footer gdpr header legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar widget""".split()
)
# Keywords are often concatenated, as in topnav or commentbox.
_BOILERPLATE_NAME = re.compile(
    "(?:top|bottom|left|right|main|sub|site|page|global|user|reader)?"
    f"(?:{'|'.join(sorted(BOILERPLATE_WORDS))}){{1,2}}"
    "(?:area|bar|block|box|container|form|item|links|list|section|slot|wrap|wrapper)?"
)
# Comment section headings in English, German, French and Spanish. The bare noun can also title an article section.
_COMMENTS = (
    "(?:comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
)
_COMMENTS_HEADING = re.compile(
    rf"(?:(?P<bare>comments|kommentare|commentaires|comentarios)|\d+ {_COMMENTS}|{_COMMENTS} ?\(\d+\)"
    rf"|(?:readers?['’]? |user |leser|leave a |schreibe einen |laisser un |deja un ){_COMMENTS}):?",
    re.IGNORECASE,
)
_MIN_WORDS_BEFORE_COMMENTS = 30
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe a state or topic rather than the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![\w-])(?:has|no|with|without|is|tag|category)[-_]\S*"
)

_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HINT_ATTRIBUTES = (*_NAMING_ATTRIBUTES, "hidden", "style")
_MAX_SHORT_ATTRIBUTES_LENGTH = 200
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SAME_PAGE_LINK = re.compile(r"""href\s*=\s*["']?#\w""", re.IGNORECASE)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; anything over seven digits is outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Chinese, Japanese and Thai do not separate words with spaces, so approximate one word per two characters.
_UNSPACED_SCRIPT = re.compile(r"[฀-๿぀-ヿ㐀-鿿]{2}")


class BlockFeatures(NamedTuple):
    """Classifier features for a text block. A missing neighbor has a word count and link density of zero."""

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    # 2 for an h1, 1 for any other heading.
    heading: float
    # -2 in boilerplate or comments, 1 in article markup, otherwise the article's share of non-link words, negated.
    place: float


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the properties that apply to its text, including those inherited from ancestors."""

    tag: str
    parent: _Element | None
    unseen: bool = False
    link: bool = False
    article: bool = False
    heading: int = 0
    furniture: bool = False
    # Possible boilerplate, flagged only by a keyword or form tag. Its contents are tracked as it may be a page wrapper.
    suspect: bool = False
    prose: float = 0
    holds_article: bool = False


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        return self.words * (1 - self.link_density)


def _filter_hint_attributes(attributes: str) -> str:
    """Reduce a long attribute string to its hint attributes; the rest is mostly URLs and data not worth caching."""
    if len(attributes) < _MAX_SHORT_ATTRIBUTES_LENGTH:
        return attributes
    return " ".join(
        match[0]
        for match in _ATTRIBUTE.finditer(attributes)
        if match[1].lower() in _HINT_ATTRIBUTES
    )


@remembering
def _parse_attribute_hints(attributes: str) -> tuple[bool, bool, bool]:
    """Return flags for whether the attributes mark an element as hidden, as boilerplate and as article content."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    names = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    words = {word.lower() for word in _NAME_PART.findall(names)}
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return (
        is_hidden,
        any(map(_BOILERPLATE_NAME.fullmatch, words)),
        not words.isdisjoint(ARTICLE_WORDS),
    )


class _PageParser:
    """Lenient single-pass HTML parser. An end tag also closes any open descendants, and closes nothing if unmatched."""

    def __init__(self, html: str):
        self.blocks: list[_Block] = []
        self._elements = [_Element("", None)]
        self._current = self._elements[0]
        self._open = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_line_break, offset = False, 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._text(html[offset:])
        self._end_block()
        self._settle_furniture()

    def _text(self, text: str) -> None:
        if not self._current.unseen:
            decoded = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._current))
            self._after_line_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in AUTO_CLOSE_TAGS and self._current.tag == tag:
            self._end(tag)
        if tag in BLOCK_TAGS or tag == "br" and self._after_line_break:
            self._end_block()
        if tag in BLOCK_TAGS and self._open["p"]:
            self._end("p")
        if tag == "br":
            self._text(" ")
            self._after_line_break = True
        if tag in VOID_TAGS or tag in HIDDEN_TAGS and attributes.endswith("/"):
            return
        is_hidden, has_boilerplate_hint, has_article_hint = _parse_attribute_hints(
            "" if tag in ("html", "body") else _filter_hint_attributes(attributes)
        )
        parent = self._current
        # An article header contains the headline, whereas a page header contains the site name.
        is_article_header = (
            parent.article
            and (tag == "header" or "header" in attributes)
            or tag in HEADING_TAGS
        )
        # A same-page link in a heading is a section anchor, not a teaser for another page.
        is_link = tag == "a" and "href" in attributes.lower()
        is_anchor = is_link and parent.heading and _SAME_PAGE_LINK.search(attributes)
        self._current = _Element(
            tag,
            parent,
            unseen=parent.unseen or is_hidden or tag in HIDDEN_TAGS,
            link=parent.link or is_link and not is_anchor,
            article=parent.article
            or has_article_hint
            and not has_boilerplate_hint
            or tag in ARTICLE_TAGS,
            heading=parent.heading or (tag in HEADING_TAGS) + (tag == "h1"),
            furniture=tag in BOILERPLATE_TAGS and not is_article_header,
            suspect=(has_boilerplate_hint or tag == "form") and not is_article_header,
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        segments, self._pieces = self._pieces, []
        if segments and (words := "".join(segment for segment, _ in segments).split()):
            text = " ".join(words)
            lengths = [len(segment.strip()) for segment, _ in segments]
            link_length = sum(
                length
                for length, (_, element) in zip(lengths, segments)
                if element.link
            )
            word_count = len(words) + (
                0 if text.isascii() else len(_UNSPACED_SCRIPT.findall(text))
            )
            self.blocks.append(
                _Block(
                    text,
                    word_count,
                    link_length / sum(lengths),
                    segments[lengths.index(max(lengths))][1],
                )
            )

    def _settle_furniture(self) -> None:
        """Mark candidate elements as boilerplate unless they wrap the article and most of the page's non-link text."""
        for block in self.blocks:
            block.element.prose += block.prose
        landmarks = (
            element
            for tag in ("main", "h1", "article")
            for element in self._elements
            if element.tag == tag
        )
        next(landmarks, self._elements[0]).holds_article = True
        for element in reversed(self._elements[1:]):
            element.parent.prose += element.prose
            element.parent.holds_article |= element.holds_article
        for element in self._elements[1:]:
            is_page_wrapper = (
                element.holds_article and 2 * element.prose > self._elements[0].prose
            )
            element.furniture |= (
                element.parent.furniture or element.suspect and not is_page_wrapper
            )


def _flag_boilerplate(blocks: list[_Block]) -> Iterator[bool]:
    """Yield whether each block is boilerplate or lies between a comment section heading and the next h1."""
    non_link_words, in_comments = 0, False
    for block in blocks:
        element = block.element
        if not element.furniture:
            if element.heading == 2:
                non_link_words, in_comments = 0, False
            elif (
                element.heading
                and not block.link_density
                and non_link_words >= _MIN_WORDS_BEFORE_COMMENTS
            ):
                heading_match = _COMMENTS_HEADING.fullmatch(block.text)
                in_comments |= bool(heading_match) and not (
                    heading_match["bare"] and element.article
                )
            non_link_words += block.prose
        yield element.furniture or in_comments


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return the text and features of every visible, non-empty block of a page, in document order.

    Character references are decoded, and whitespace is collapsed and trimmed. A block ends at a block-level tag
    or two consecutive line breaks. A single line break is treated as whitespace.
    """
    blocks = _PageParser(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")).blocks
    boilerplate_flags = list(_flag_boilerplate(blocks))
    word_counts = [
        (block.prose, block.element)
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
        if not is_boilerplate
    ]
    article_ratio = sum(count for count, element in word_counts if element.article) / (
        sum(count for count, _ in word_counts) or 1
    )
    shallow_features = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    return [
        (
            text,
            BlockFeatures(
                *features,
                *prev_features,
                *next_features,
                element.heading,
                -2 if is_boilerplate else element.article or -article_ratio,
            ),
        )
        for (
            text,
            *features,
            element,
        ), prev_features, next_features, is_boilerplate in zip(
            blocks, shallow_features, shallow_features[2:], boilerplate_flags
        )
    ]
