"""Validate role family labels against out-of-fold naive Bayes predictions from job titles and tech stacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    lit,
    pmod,
    split,
    xxhash64,
)

from jobloom.functions.text import slug
from jobloom.operators.naive_bayes import with_held_out_prediction
from jobloom.scratch import checkpoint

FOLDS = 5


def suggest_role_labels(postings: DataFrame, seed: int = 42) -> DataFrame:
    """Return each posting's role family, its random ``fold`` and the out-of-fold prediction ``suggested_group``.

    ``needs_review`` is true when the label and the prediction differ or either is null.
    """
    fold = pmod(xxhash64("job_id", lit(seed)), lit(FOLDS)).cast("int").alias("fold")
    tokens = array_remove(
        split(slug(concat_ws(" ", "job_title", "tech_stack")), " "), ""
    ).alias("words")
    documents = checkpoint(
        postings.select("job_id", col("job_title_group").alias("label"), fold, tokens)
    )
    return with_held_out_prediction(documents, "job_id", FOLDS).selectExpr(
        "job_id",
        "label AS job_title_group",
        "fold",
        "predicted AS suggested_group",
        "(label = predicted) IS NOT TRUE AS needs_review",
    )
