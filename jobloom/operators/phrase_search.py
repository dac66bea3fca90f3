"""Dictionary phrase matching whose cost per text does not grow with the dictionary size.

A dictionary small enough to broadcast is compiled into an Aho-Corasick automaton on each worker, avoiding a shuffle.
A larger one stays distributed: each phrase is indexed by its rarest n-gram, the n-grams of the texts are equi-joined
with that index, and the few resulting candidates are verified against each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from jobloom.functions.columns import named
from jobloom.operators.bounded import get_max_broadcast_bytes
from jobloom.operators.joins import look_up
from jobloom.operators.workers import cache_per_worker
from jobloom.scratch import checkpoint_with_metrics, stage_as_parquet

# An automaton is several times larger than its phrases, so scale their size by this when checking the broadcast limit.
_AUTOMATON_FACTOR = 6


@dataclass(frozen=True)
class MatchUnit:
    """The tokenization used for matching. Phrases match only whole tokens, delimited by ``separator`` if it is set."""

    separator: str | None
    gram_sizes: tuple[int, ...]

    def marked(self, text: Column) -> Column:
        """Wrap each delimited token in angle brackets so that matching reduces to a substring search."""
        if self.separator is None:
            return text
        return concat(lit("<"), regexp_replace(text, self.separator, ">$0<"), lit(">"))

    def grams(self, marked: Column, size: Column) -> Column:
        """Return the distinct n-grams of ``size`` tokens in a marked text."""
        pattern = (
            "(?s)(?=(..{%d}))."
            if self.separator is None
            else "(?s)(?=(<[^>]*+>(?:.<[^>]*+>){%d}))<[^>]*+"
        )
        return array_distinct(
            regexp_extract_all(marked, format_string(pattern, size - 1), 1)
        )

    def gram_size(self, marked: Column) -> Column:
        """Return the largest of ``gram_sizes`` that does not exceed a marked phrase's token count."""
        token_count = (
            length(marked) if self.separator is None else regexp_count(marked, lit("<"))
        )
        return coalesce(
            *(when(token_count >= size, size) for size in reversed(self.gram_sizes))
        )


# Words and items must not contain angle brackets. Slugs and normalized texts never do.
CHARACTERS = MatchUnit(None, (1, 2, 4, 8, 16, 32))
WORDS = MatchUnit("[^a-z0-9]", (1, 2, 4))
ITEMS = MatchUnit(",", (1,))


def with_phrase_matches(
    df: DataFrame, text: Column, dictionary: DataFrame, unit: MatchUnit, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the dictionary rows whose phrase occurs in ``text``, sorted by phrase.

    The dictionary's first column must be a unique ``phrase``. Matches may overlap. A null text has no matches,
    and a null or empty phrase never matches.
    """
    marked = unit.marked(col("phrase"))
    entries, metrics = checkpoint_with_metrics(
        dictionary.filter(col("phrase") != "").select(
            struct("*").alias("entry"), marked.alias("marked")
        ),
        size=F.sum(
            octet_length(col("entry").cast("string"))
            + _AUTOMATON_FACTOR * octet_length("marked")
        ),
        gram_sizes=collect_set(unit.gram_size(col("marked"))),
    )
    if not metrics["size"]:
        return df.withColumn(
            output_col, array().cast(ArrayType(entries.schema["entry"].dataType))
        )
    texts = df.withColumn("_marked", coalesce(unit.marked(text), lit("")))
    if metrics["size"] <= get_max_broadcast_bytes(df.sparkSession):
        return texts.withColumn(output_col, _match_by_automaton(entries)).drop(
            "_marked"
        )
    if df.isStreaming:
        raise ValueError(
            "A stream can only use a dictionary that fits spark.jobloom.broadcastBytes."
        )
    return _match_by_join(
        texts, entries, unit, sorted(metrics["gram_sizes"]), output_col
    ).select(*map(named, df.columns), output_col)


def with_lookup_map(
    df: DataFrame, items: Column, dictionary: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, mapping the ``items`` found in the dictionary's first column to the values in its second."""
    matched = with_phrase_matches(
        df,
        array_join(items, ","),
        dictionary.toDF("phrase", "value"),
        ITEMS,
        output_col,
    )
    return matched.withColumn(output_col, map_from_entries(output_col))


def _match_by_automaton(entries: DataFrame) -> Column:
    collected = entries.select("*", "entry.phrase").toArrow().sort_by("phrase")

    def build_matcher() -> tuple[ahocorasick.Automaton, pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, marked in enumerate(collected["marked"].to_pylist()):
            automaton.add_word(marked, index)
        automaton.make_automaton()
        return automaton, collected["entry"].combine_chunks()

    get_matcher = cache_per_worker(entries.sparkSession, build_matcher)

    @arrow_udf(ArrayType(entries.schema["entry"].dataType))
    def find_matches(texts: pa.Array) -> pa.Array:
        automaton, entry_array = get_matcher()
        matches = [
            sorted({index for _, index in automaton.iter(text)})
            for text in np.asarray(texts)
        ]
        indices = pa.array(matches, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(
            indices.offsets, entry_array.take(indices.values)
        )

    return find_matches.asNondeterministic()(make_valid_utf8("_marked"))


def _index_by_rarest_ngram(entries: DataFrame, unit: MatchUnit) -> DataFrame:
    """Index each ``candidate`` by its least frequent ``gram``. A phrase equal to its n-gram needs no verification."""
    marked = col("marked")
    ngrams = entries.withColumn(
        "gram", explode(unit.grams(marked, unit.gram_size(marked)))
    )
    shared_ngrams = (
        ngrams.groupBy("gram").agg(count("*").alias("phrases")).filter("phrases > 1")
    )
    candidate = struct("entry", nullif(marked, "gram").alias("unchecked")).alias(
        "candidate"
    )
    rarest = min_by(
        struct("gram", candidate), struct(coalesce("phrases", lit(1)), "gram")
    ).alias("filed")
    return (
        look_up(ngrams, shared_ngrams, "gram", "left")
        .groupBy("marked")
        .agg(rarest)
        .select("filed.*")
    )


def _match_by_join(
    texts: DataFrame,
    entries: DataFrame,
    unit: MatchUnit,
    gram_sizes: list[int],
    output_col: str,
) -> DataFrame:
    texts = stage_as_parquet(texts.withColumn("_row", monotonically_increasing_id()))
    marked = col("_marked")
    ngrams = concat(*(unit.grams(marked, lit(size)) for size in gram_sizes))
    joined = look_up(
        texts.select("_row", explode(ngrams).alias("gram")),
        _index_by_rarest_ngram(entries, unit),
        "gram",
    )
    candidates = joined.groupBy("_row").agg(
        sort_array(collect_list("candidate")).alias("_candidates")
    )

    def is_match(candidate: Column) -> Column:
        return candidate["unchecked"].isNull() | marked.contains(candidate["unchecked"])

    matches = F.filter(coalesce("_candidates", array()), is_match)["entry"]
    return texts.join(candidates.hint("merge"), "_row", "left").withColumn(
        output_col, matches
    )
