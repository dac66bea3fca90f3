"""Map rare spellings in a corpus to frequent words at edit distance 1.

Neighbours (words one edit apart) are identical except around their first difference, which allows *blocking*: a block
holds words of one length, plus words one letter shorter, that match outside a window of positions. Each pair is found
in exactly one block, the one whose window contains its first difference. Windows start at half a word and are halved
again for oversized blocks, so common prefixes and suffixes do not cause skew. Blocks are searched with a
``PositionIndex``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from jobloom.llm.expressions import text_or_empty
from jobloom.llm.position_index import PositionIndex
from jobloom.operators.joins import look_up
from jobloom.scratch import (
    checkpoint_with_metrics,
    checkpoint_with_count,
    stage_as_parquet,
)

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT, FORM_RATIO = 7, 2, 10
BLOCK_WORDS = 4096

# Approximate number of letters a task indexes at a time. A larger block is still indexed in one piece.
_CHUNK_LETTERS = 1 << 16
_BLOCK_KEY = ("width", "start", "outside")
_NEIGHBOUR_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(
    documents: DataFrame, *keep_cols: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``keep_cols`` and a ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Texts are not truncated; null and empty texts produce no rows.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    raw_word = col("run")
    ascii_lowered = translate(raw_word, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(raw_word) == length(raw_word), lower(raw_word)).otherwise(
        ascii_lowered
    )
    return documents.select(*keep_cols, explode(matches).alias("run")).select(
        *keep_cols, word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    # A plain length filter would be pushed below the aggregation, making Spark compute every word twice.
    word_count = count_if(length("word") >= min_length).alias("n")
    return (
        occurrences.groupBy("word")
        .agg(word_count)
        .filter(col("n") >= max(min_count, 1))
    )


def _split_windows(members: DataFrame) -> DataFrame:
    """Emit one row per half of each member's window, with the letters ``outside`` that half."""
    start, width = col("start"), col("width")
    left_width = shiftright(width, 1)
    halves = array(
        struct(start.alias("start"), left_width.alias("width")),
        struct(
            (start + left_width).alias("start"), (width - left_width).alias("width")
        ),
    )
    outside = concat(
        left("word", start),
        substr("word", start + width + 1 - col("is_shorter").cast("int")),
    )
    return (
        members.select("word", "n", "is_shorter", inline(halves))
        .filter(width > 0)
        .withColumn("outside", outside)
    )


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign words to blocks, splitting any block with more than ``block_words`` members.

    Only a block with a one-letter window can exceed the limit, and its size is bounded by the alphabet.
    """
    exploded = words.select(
        "word", "n", explode(array(lit(False), lit(True))).alias("is_shorter")
    )
    full_window = {
        "start": lit(0),
        "width": length("word") + col("is_shorter").cast("int"),
    }
    members = _split_windows(exploded.withColumns(full_window))
    completed = []
    while True:
        members = members.withColumn("block", xxhash64(*_BLOCK_KEY))
        block_sizes = (
            members.filter(col("width") > 1)
            .groupBy("block")
            .agg(count("*").alias("crowd"))
        )
        oversized, num_oversized = checkpoint_with_count(
            block_sizes.filter(col("crowd") > block_words)
        )
        if not num_oversized:
            return reduce(DataFrame.unionByName, completed, members)
        flagged = look_up(members, oversized, "block", "left")
        completed.append(flagged.filter(isnull("crowd")).drop("crowd"))
        members = stage_as_parquet(_split_windows(flagged.filter(isnotnull("crowd"))))


def _block_start_mask(members: pa.RecordBatch) -> np.ndarray:
    """Return a mask marking the first row of each block. Rows must be sorted by block key."""
    key_changes = (
        pc.not_equal(members[name][1:], members[name][:-1]).to_numpy(
            zero_copy_only=False
        )
        for name in _BLOCK_KEY
    )
    return np.append(True, reduce(np.logical_or, key_changes))


def _iter_block_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into chunks of complete blocks with the same window width."""
    remainder = []
    for batch in filter(len, batches):
        members = pa.concat_batches([*remainder, batch])
        starts = np.flatnonzero(_block_start_mask(members))
        widths = members["width"].to_numpy()
        chunk_ids = widths.cumsum()[starts] // _CHUNK_LETTERS
        chunk_starts = starts[
            (np.diff(chunk_ids, prepend=-1) != 0)
            | (np.diff(widths[starts], prepend=-1) != 0)
        ]
        yield from (members[start:end] for start, end in pairwise(chunk_starts))
        remainder = [members[chunk_starts[-1] :]]
    yield from remainder


def _find_neighbour_pairs(members: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the neighbour pairs in a chunk, with each pair in both directions."""
    # Zero-pad shorter words that end inside the window. Code points are offset by one, so zero is never a letter.
    windows = members["window"]
    width = members["width"][0].as_py()
    codes = np.zeros((len(members), width), np.uint32)
    has_letter = np.arange(width) < pc.utf8_length(windows).to_numpy()[:, None]
    codes[has_letter] = (
        np.frombuffer(
            "".join(windows.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        + 1
    )
    encoded = pa.array(codes.ravel()).dictionary_encode()
    letter_ids = encoded.indices.to_numpy().reshape(codes.shape)

    block_ids = _block_start_mask(members).cumsum()
    is_shorter = members["is_shorter"].to_numpy(zero_copy_only=False)
    indexed_rows = np.flatnonzero(~is_shorter)
    block_bounds = (
        np.searchsorted(block_ids[indexed_rows], block_ids, side)
        for side in ("left", "right")
    )
    index = PositionIndex(letter_ids[indexed_rows], len(encoded.dictionary))
    query_rows, matches = index.one_edit_away(letter_ids, is_shorter, *block_bounds)
    needs_reverse = is_shorter[query_rows]
    return np.append(query_rows, indexed_rows[matches[needs_reverse]]), np.append(
        indexed_rows[matches], query_rows[needs_reverse]
    )


def _find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour of each word that has neighbours in its block."""
    for members in _iter_block_chunks(batches):
        word_rows, neighbour_rows = _find_neighbour_pairs(members)
        # Each block is sorted by descending count, then word, so the lowest row index is the best neighbour.
        n_near = np.bincount(word_rows, minlength=len(members))
        best_rows = np.full(len(members), len(members))
        np.minimum.at(best_rows, word_rows, neighbour_rows)
        rows = np.flatnonzero(n_near)
        words, counts = members["word"], members["n"]
        columns = [
            words.take(rows),
            n_near[rows],
            words.take(best_rows[rows]),
            counts.take(best_rows[rows]),
        ]
        yield pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _with_canonical_forms(
    words: DataFrame, form_ratio: int, block_words: int
) -> DataFrame:
    window = substr("word", col("start") + 1, col("width")).alias("window")
    neighbours = (
        _assign_blocks(words, block_words)
        .drop("block")
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, desc("n"), "word")
        .select("*", window)
        .mapInArrow(_find_neighbours, _NEIGHBOUR_SCHEMA)
    )
    canonical = when(col("best_n") >= form_ratio * col("n"), struct("best", "best_n"))
    best_neighbour = min_by(
        struct("best", "best_n"),
        when(isnotnull("best"), struct(-col("best_n"), "best")),
    )
    return (
        neighbours.unionByName(
            words.withColumn("n_near", lit(0)), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            best_neighbour.alias("offer"),
        )
        .select("word", "n", "n_near", "offer.*")
        .select(
            "word",
            canonical["best"].alias("form"),
            "n",
            "n_near",
            canonical["best_n"].alias("form_n"),
        )
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that is itself a variant.

    Uses pointer jumping: each iteration doubles the distance followed along a chain.
    """
    forms = word_forms.select(col("form").alias("word")).dropna().distinct()
    roots = word_forms.dropna(subset="form").join(
        forms.hint("merge"), "word", "left_semi"
    )
    roots, num_updated = checkpoint_with_count(
        roots.select("word", "form").toDF("form", "root")
    )
    while num_updated:
        next_hops = look_up(roots, roots.toDF("root", "further"), "root", "left")
        root = coalesce("further", "root").alias("root")
        roots, metrics = checkpoint_with_metrics(
            next_hops.select("form", root, "further"), moved=count("further")
        )
        roots = roots.drop("further")
        num_updated = metrics["moved"]
    return roots


def group_variants(
    words: DataFrame, form_ratio: int = FORM_RATIO, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Map each distinct ``word`` with count ``n``, as returned by ``count_words``, to its canonical form.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts a
    word's neighbours. ``form`` is the most frequent neighbour, with ties broken lexicographically, provided that its
    count ``form_n`` is at least ``form_ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain
    of forms, or the word itself if it has no form.

    Words may have any length. Null words are dropped, other columns are ignored, and empty input returns no rows.
    ``block_words`` affects only how the work is partitioned, never the result.
    """
    if form_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or following forms might never end."
        )
    words = stage_as_parquet(
        words.select("word", col("n").cast("long")).filter(
            isnotnull("word") & (col("n") > 0)
        )
    )
    word_forms = stage_as_parquet(_with_canonical_forms(words, form_ratio, block_words))
    variants = look_up(
        word_forms.dropna(subset="form"), _resolve_roots(word_forms), "form", "left"
    )
    all_words = variants.unionByName(
        word_forms.filter(isnull("form")), allowMissingColumns=True
    )
    return all_words.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Run ``group_variants`` on the corpus words that meet the default length and count thresholds.

    Only the ``text`` column is read, without truncation. Null and empty texts contribute no words, and duplicate
    rows are each counted.
    """
    return group_variants(count_words(extract_words(documents)))
