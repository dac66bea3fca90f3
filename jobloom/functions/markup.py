"""Extract text and attributes from stored HTML pages using CSS selectors.

This is the only page-parsing step that runs in Python, since Spark has no HTML functions. It
returns all raw matches; filtering and cleaning them is left to Spark.
Assumes browser-serialised HTML: balanced lower-case tags and double-quoted attribute values.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# The HTML elements that have no closing tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""(?:[^">]++|"[^"]*+")*+"""
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
      | <!--.*?(?:-->|\Z)
      | <(script|style)(?=[\s/>]){_TAG_BODY_PATTERN}>.*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>
      | <[^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r'([^\s="/]+)(?:\s*=\s*"([^"]*)")?')
_CLASS = re.compile(r'(?:[^"]*"[^"]*")*?[^"]*?\sclass="([^"]*)"')
_SELECTOR_STEP = re.compile(r"(?=\S)([\w-]*)(?:\.([\w-]+))?(?:\[([\w-]+)\])?")


@dataclass(frozen=True)
class ExtractionSpec:
    """Specifies what to extract from each ``selector`` match. Defaults to its text nodes joined by spaces.

    A selector is a chain of descendant steps of the form ``tag.class[attribute]``. An empty
    selector matches the current scope element itself.
    """

    selector: str
    attribute: str | None = None
    parts: Mapping[str, ExtractionSpec] | None = None
    separate_nodes: bool = False
    nearest_ancestor: str | None = None

    @cached_property
    def steps(self) -> list[tuple[str, str, str]]:
        """The (tag, class, attribute) of each selector step, with empty strings for omitted parts."""
        return _SELECTOR_STEP.findall(self.selector)

    def arrow_type(self) -> pa.DataType:
        """Return the Arrow list type for this spec's matches."""
        if self.parts:
            return pa.list_(
                pa.struct(
                    {name: part.arrow_type() for name, part in self.parts.items()}
                )
            )
        return pa.list_(pa.list_(pa.string()) if self.separate_nodes else pa.string())


class _ParsedPage:
    """A page's text nodes and elements, numbered in document order, with elements indexed by tag and class.

    Element 0 is the document root. An element's descendants have the ids between its own and its end offset, exclusive.
    """

    def __init__(self, markup: str):
        texts, index = [], defaultdict(list)
        # Per element: (tag, raw attributes, parent id, index of its first text node).
        elements: list[tuple[str, str, int, int]] = [("", "", 0, 0)]
        # Per closed element: exclusive end offsets into elements and texts.
        ends: dict[int, tuple[int, int]] = {}
        current_id = 0
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(markup):
            if text:
                texts.append(text)
            elif closing_slash:
                if tag == elements[current_id][0]:
                    ends[current_id] = len(elements), len(texts)
                    current_id = elements[current_id][2]
            elif tag:
                element_id = len(elements)
                elements.append((tag, attributes, current_id, len(texts)))
                index[tag].append(element_id)
                if attributes and (class_match := _CLASS.match(attributes)):
                    for class_name in class_match[1].split():
                        index["." + class_name].append(element_id)
                if tag in _VOID_TAGS:
                    ends[element_id] = element_id + 1, len(texts)
                else:
                    current_id = element_id
        self.texts = texts
        self.elements = elements
        self.index = index
        self.ends = defaultdict(lambda: (len(elements), len(texts)), ends)

    def attributes(self, element_id: int) -> dict[str, str]:
        """Return an element's attributes without decoding HTML entities."""
        return dict(_ATTRIBUTE.findall(self.elements[element_id][1]))

    def select(self, scope_id: int, spec: ExtractionSpec) -> list[int]:
        """Return the ids of the elements within ``scope_id`` that match the selector, in document order."""
        matches = [scope_id]
        for tag, class_name, attribute in spec.steps:
            candidates = self.index["." + class_name if class_name else tag]
            descendants = set()
            for ancestor_id in matches:
                descendants.update(
                    candidates[
                        bisect_right(candidates, ancestor_id) : bisect_left(
                            candidates, self.ends[ancestor_id][0]
                        )
                    ]
                )
            matches = sorted(descendants)
            if tag and class_name:
                matches = [
                    element_id
                    for element_id in matches
                    if self.elements[element_id][0] == tag
                ]
            if attribute:
                matches = [
                    element_id
                    for element_id in matches
                    if attribute in self.attributes(element_id)
                ]
        return matches

    def read(self, element_id: int, spec: ExtractionSpec) -> dict | list | str | None:
        """Extract the value described by ``spec`` from a matched element."""
        while (
            spec.nearest_ancestor
            and self.elements[element_id][0] != spec.nearest_ancestor
        ):
            if not element_id:
                return None
            element_id = self.elements[element_id][2]
        if spec.parts:
            return {
                name: [
                    self.read(match, part) for match in self.select(element_id, part)
                ]
                for name, part in spec.parts.items()
            }
        if spec.attribute:
            return unescape(self.attributes(element_id).get(spec.attribute, ""))
        text_nodes = self.texts[self.elements[element_id][3] : self.ends[element_id][1]]
        return (
            list(map(unescape, text_nodes))
            if spec.separate_nodes
            else unescape(" ".join(text_nodes))
        )


def extract_from_page(
    markup: str | None, specs: Mapping[str, ExtractionSpec]
) -> dict[str, list]:
    """Extract the matches for each named spec from one page. A null page is treated as empty."""
    return _ParsedPage(markup or "").read(0, ExtractionSpec("", parts=specs))


def extract_fields(markup: Column, specs: Mapping[str, ExtractionSpec]) -> Column:
    """Return a struct column with one array of matches per named spec, in document order."""
    result_type = ExtractionSpec("", parts=specs).arrow_type().value_type

    @arrow_udf(from_arrow_type(result_type))
    def extract_fields_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_from_page(page.as_py(), specs) for page in pages], result_type
        )

    # Mark the UDF nondeterministic to block filter pushdown below the projection, which would parse every page twice.
    return extract_fields_udf.asNondeterministic()(markup)
