"""Multinomial naive Bayes with add-one smoothing, cross-validated on all folds at once with distributed word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
)

from jobloom.functions.columns import nested_literal
from jobloom.operators.bounded import collect_at_most, get_max_model_categories
from jobloom.operators.joins import look_up
from jobloom.scratch import checkpoint

# Logarithms are summed as integer multiples of this unit so that summation order cannot affect ties.
_FIXED_POINT_UNIT = 1e-9
_CLASS_SCHEMA = "struct<label string, prior long, per_word long>"


def _fixed_point_log(value: Column) -> Column:
    return rint(log(value) / _FIXED_POINT_UNIT).cast("long")


def _sum_out_of_fold_counts(counts: DataFrame, num_folds: int, *keys: str) -> DataFrame:
    """For each fold, sum ``count`` over all other folds."""
    out_of_fold = counts.withColumn(
        "fold", explode(array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold")))
    )
    return out_of_fold.groupBy("fold", *keys).agg(F.sum("count").alias("count"))


def _compute_class_params(
    labelled: DataFrame, word_counts: DataFrame, num_folds: int
) -> Column:
    """Return each fold's training labels with their unnormalized log prior and per-word log normalizer."""
    priors = _sum_out_of_fold_counts(
        labelled.groupBy("fold", "label").count(), num_folds, "label"
    )
    totals = word_counts.groupBy("fold", "label").agg(F.sum("count").alias("total"))
    vocab_sizes = word_counts.groupBy("fold").agg(
        count_distinct("word").alias("vocabulary")
    )
    class_stats = (
        priors.join(totals, ["fold", "label"], "left")
        .join(vocab_sizes, "fold", "left")
        .fillna(0)
    )
    log_normalizer = _fixed_point_log(
        greatest(col("total") + col("vocabulary"), lit(1))
    ).alias("per_word")
    class_params = class_stats.select(
        "fold", "label", _fixed_point_log(col("count")).alias("prior"), log_normalizer
    )
    rows = collect_at_most(
        class_params,
        get_max_model_categories(labelled.sparkSession),
        "list of the folds' labels",
    )
    params_by_fold = [
        [row.asDict() for row in rows if row["fold"] == fold]
        for fold in range(num_folds)
    ]
    return nested_literal(params_by_fold, f"array<array<{_CLASS_SCHEMA}>>")


def with_held_out_prediction(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Add the out-of-fold prediction for each row as ``predicted``.

    ``df`` must be materialized and have a unique ``key``, ``words``, a zero-based ``fold`` and a nullable ``label``.
    The prediction is the most likely label given the labelled rows of the other folds, or null if there are none.
    Ties go to the smallest label. Out-of-vocabulary words are ignored.
    """
    labelled = df.filter(isnotnull("label"))
    occurrences = labelled.select("fold", "label", explode("words").alias("word"))
    in_fold_counts = occurrences.groupBy("fold", "label", "word").count()
    word_counts = checkpoint(
        _sum_out_of_fold_counts(in_fold_counts, num_folds, "label", "word")
    )
    log_counts = collect_list(
        struct("label", _fixed_point_log(col("count") + 1).alias("gain"))
    ).alias("gains")
    term = struct("fold", "word").alias("term")
    model = word_counts.groupBy(term).agg(log_counts)

    terms = df.select(key, "fold", explode("words").alias("word")).select(key, term)
    label_scores = (
        look_up(terms, model, "term")
        .select(key, posexplode("gains"))
        .groupBy(key, "col.label")
        .agg(F.sum("col.gain").alias("gain"), count_if(col("pos") == 0).alias("known"))
    )
    row_scores = label_scores.groupBy(key).agg(
        map_from_entries(collect_list(struct("label", "gain"))).alias("_gains"),
        F.sum("known").alias("_known"),
    )

    def compute_neg_log_posterior(params: Column) -> Column:
        log_count_sum = coalesce(col("_gains")[params["label"]], lit(0))
        return struct(
            coalesce("_known", lit(0)) * params["per_word"]
            - params["prior"]
            - log_count_sum,
            params.alias("each"),
        )

    prediction = array_min(
        transform(
            get(_compute_class_params(labelled, word_counts, num_folds), "fold"),
            compute_neg_log_posterior,
        )
    )["each"]["label"]
    return (
        df.join(row_scores, key, "left")
        .withColumn("predicted", prediction)
        .drop("_gains", "_known")
    )
