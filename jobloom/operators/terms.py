"""Statistics over arrays of terms: TF-IDF weights, co-occurrence counts and frequent itemsets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from jobloom.functions.columns import let
from jobloom.operators.joins import join_group_stats
from jobloom.scratch import checkpoint_with_metrics, checkpoint_with_count


def _term_counts(words: Column) -> Column:
    """Compute per-row term frequencies by run-length encoding the sorted array, which avoids a shuffle."""

    def run_length_encode(terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(terms[end].alias("term"), length.cast("long").alias("tf"))

            return transform(run_ends, encode_run)

        end_positions = transform(
            terms, lambda term, pos: when(~term.eqNullSafe(get(terms, pos + 1)), pos)
        )
        return let(array_compact(end_positions), encode_runs)

    return let(sort_array(words), run_length_encode)


def tf_idf(documents: DataFrame, key: str, text: Column) -> DataFrame:
    """Return key, term, tf, df and tfidf = tf * ln((N + 1) / (df + 1)) for the space-separated words of ``text``."""
    texts, num_docs = checkpoint_with_count(documents.select(key, text.alias("text")))
    words = array_remove(split("text", " "), "")
    doc_terms = texts.select(explode(array_distinct(words)).alias("term"))
    doc_frequencies = doc_terms.groupBy("term").agg(count("*").alias("df"))
    term_frequencies = texts.select(key, inline(_term_counts(words)))
    weight = col("tf") * log((num_docs + 1) / (col("df") + 1))
    joined = join_group_stats(
        term_frequencies, doc_frequencies, ["term"], group_size="df", spread_by=[key]
    )
    return joined.select(key, "term", "tf", "df", weight.alias("tfidf"))


def _count_distinct_baskets(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return each distinct basket, sorted, as ``rest``, with its count (``weight``) and an empty itemset ``items``."""
    basket_counts = baskets.groupBy(sort_array(items_col).alias("rest")).agg(
        count("*").alias("weight")
    )
    return basket_counts.withColumn("items", F.slice("rest", 1, 0))


def _extended(itemsets: DataFrame) -> DataFrame:
    """Generate every one-item extension of each itemset from the remaining items (``rest``) of its basket."""
    return itemsets.select("*", posexplode("rest").alias("place", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "weight",
    )


def co_occurrences(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return the ``count`` of baskets containing each pair item_a <= item_b. Self-pairs give single-item counts.

    Intended for items from a fixed vocabulary, which bounds the basket size. Identical baskets are exploded once.
    """
    return (
        _extended(_count_distinct_baskets(baskets, items_col))
        .select(
            "weight",
            get("items", 0).alias("item_a"),
            explode(concat("items", "rest")).alias("item_b"),
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("count"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, min_count: int, support_denominator: int
) -> DataFrame:
    """Find itemsets of two or more items with count >= ``min_count`` and support >= 1 / ``support_denominator``.

    Returns the sorted ``items``, their count and support, and is_maximal (true if there is no frequent superset).

    Itemsets are extended by one item per pass and counted with a plain aggregation. Spark's FPGrowth is
    not used because it sends all baskets containing a popular item to a single task.
    """
    distinct_baskets, metrics = checkpoint_with_metrics(
        _count_distinct_baskets(baskets, items_col), total=F.sum("weight")
    )
    num_baskets = metrics["total"] or 0
    count_threshold = max(min_count, -(-num_baskets // support_denominator))
    candidates = _extended(_extended(distinct_baskets))
    levels = []
    while True:
        counts = candidates.groupBy("items").agg(F.sum("weight").alias("count"))
        frequent, num_frequent = checkpoint_with_count(
            counts.filter(col("count") >= count_threshold)
        )
        levels.append(frequent)
        # Apriori property: an n-itemset can be frequent only if all n of its subsets at this level are.
        if num_frequent < len(levels) + 2:
            break
        prefixes = candidates.filter(size("rest") > 0)
        candidates = _extended(
            join_group_stats(
                prefixes, frequent, ["items"], group_size="count", spread_by=["rest"]
            )
        )

    # Checking immediate subsets is enough: every non-maximal itemset has a frequent superset one item larger.
    itemsets = reduce(DataFrame.union, levels)
    subsets = itemsets.select(
        explode(transform("items", lambda item: array_remove("items", item))).alias(
            "items"
        )
    )
    return (
        itemsets.unionByName(subsets, allowMissingColumns=True)
        .groupBy("items")
        .agg(F.max("count").alias("count"), (count("*") == 1).alias("is_maximal"))
        .filter(size("items") > 1)
        .withColumn("support", col("count") / num_baskets)
    )
