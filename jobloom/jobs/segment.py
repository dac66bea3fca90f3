"""Fit and save the market segmentation model, and assign postings from later crawls to its segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobloom.jobs.result import JobResult
from jobloom.plans import cleaning
from jobloom.plans.segments import Segmentation, SegmentModel
from jobloom.plans.skills import with_skill_features
from jobloom.sources.rules import RuleBook
from jobloom.sources.tables import OutputFolder

MODEL_TABLE = "segment_model"


def fit_and_save_model(
    postings: DataFrame, rules: RuleBook, output: OutputFolder
) -> JobResult:
    """Cluster cleaned postings and save the model as JSON in the single-row ``segment_model`` table."""
    model = Segmentation(with_skill_features(postings, rules.vocabulary)).model()
    model_table = output.write(
        MODEL_TABLE,
        output.spark.range(0, 1, 1, 1).select(lit(model.to_json()).alias("model")),
    )
    return JobResult(model_table, {"cluster_names": model.names})


def assign(
    records: DataFrame, rules: RuleBook, model_path: str, output: OutputFolder
) -> JobResult:
    """Clean raw records, assign each posting to the nearest saved cluster, and write ``segmented_postings``."""
    model = SegmentModel.from_json(
        output.spark.read.parquet(model_path).first()["model"]
    )
    features = with_skill_features(
        cleaning.clean(cleaning.prepare_raw(records), rules), rules.vocabulary
    )
    table = output.write("segmented_postings", model.assign(features))
    return JobResult(table, {"segmented_rows": table.count()})


def write_nearest_neighbours(
    postings: DataFrame, rules: RuleBook, output: OutputFolder
) -> JobResult:
    """Write ``similar_postings``, with each cleaned posting's ten nearest neighbours, and ``neighbour_map``."""
    segmentation = Segmentation(with_skill_features(postings, rules.vocabulary))
    neighbours = output.write("similar_postings", segmentation.similar_postings())
    return JobResult(
        neighbours,
        {
            "mapped_postings": output.write(
                "neighbour_map", segmentation.neighbour_map()
            ).count()
        },
    )
