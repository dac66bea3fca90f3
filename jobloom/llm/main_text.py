"""Main text extraction for web pages: a decision tree classifies each flat text block as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64

from jobloom.llm.batches import map_slices, iter_slices
from jobloom.llm.decision_tree import DecisionTree
from jobloom.llm.html_blocks import BlockFeatures, extract_text_blocks
from jobloom.llm.page_examples import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"
MAX_EXAMPLES = 100_000


def _valid_utf8_column(name: str) -> Column:
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def _extract_blocks(pages: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the flattened block texts and features of all pages, and the offsets that delimit each page."""
    texts, features, offsets = [], [], [0]
    for html in pages.to_pylist():
        for text, block_features in extract_text_blocks(html):
            texts.append(text)
            features.extend(block_features)
        offsets.append(len(texts))
    return (
        texts,
        np.array(features, float).reshape(-1, len(BlockFeatures._fields)),
        np.array(offsets),
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        main_blocks_per_page = (
            set(text.as_py().split(BLOCK_SEPARATOR)) for text in batch["main_text"]
        )
        for texts, features, offsets in map(
            _extract_blocks, iter_slices(batch["html"])
        ):
            pages = zip(offsets, offsets[1:], main_blocks_per_page)
            is_main = [
                text in main_blocks
                for start, end, main_blocks in pages
                for text in texts[start:end]
            ]
            yield pa.record_batch(
                [*features.T, pa.array(is_main, pa.bool_())],
                [*BlockFeatures._fields, "is_main"],
            )


def build_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return the ``BlockFeatures`` of each block in ``html``, labelled ``is_main`` if it is in ``main_text``."""
    schema = ", ".join(
        [*(f"{name} double" for name in BlockFeatures._fields), "is_main boolean"]
    )
    return pages.select(
        _valid_utf8_column("html"), _valid_utf8_column("main_text")
    ).mapInArrow(_label_batches, schema)


def _extract_main_texts(tree: DecisionTree, pages: pa.Array) -> pa.Array:
    texts, features, offsets = _extract_blocks(pages)
    is_main = tree.predict(features)
    blocks = pa.ListArray.from_arrays(
        np.append(0, is_main.cumsum())[offsets],
        pa.array(texts, pa.string()).filter(is_main),
    )
    return pc.binary_join(blocks, BLOCK_SEPARATOR)


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text using a decision tree over ``BlockFeatures`` that predicts true for main text blocks."""

    tree: DecisionTree

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_depth: int = 8,
        min_leaf: int = 8,
    ) -> MainTextExtractor:
        """Train on pages with ``html`` and ``main_text``, whose blocks must be joined by ``BLOCK_SEPARATOR``.

        At most ``max_examples`` labelled blocks are sampled by hash. With no examples, the tree rejects every block.
        """
        blocks = build_labelled_blocks(pages)
        examples = (
            blocks.orderBy(xxhash64(*blocks.columns)).limit(max_examples).toArrow()
        )
        *features, labels = (column.to_numpy() for column in examples.columns)
        return cls(
            DecisionTree.fit(np.column_stack(features), labels, max_depth, min_leaf)
        )

    @classmethod
    def starter(cls, spark: SparkSession) -> MainTextExtractor:
        """Train an extractor on the labelled pages bundled with the library."""
        return cls.fit(
            spark.createDataFrame(pa.Table.from_pylist(generate_labelled_pages()))
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text blocks of ``html``, in page order and separated by blank lines.

        Null pages, empty pages and pages without main text give an empty string. Pages are parsed in full regardless
        of length or depth, and malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, empty
        input gives empty output, and an existing ``text`` column is overwritten. No shuffle is required.
        """
        return pages.withColumn(
            "text",
            map_slices(
                _valid_utf8_column("html"),
                lambda: self.tree,
                _extract_main_texts,
                pa.string(),
            ),
        )

    def describe(self) -> str:
        """Return the tree's decision rules as text."""
        return self.tree.describe(BlockFeatures._fields)
