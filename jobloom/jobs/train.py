"""Train and save the baseline salary model, and score new postings with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from jobloom.jobs.result import JobResult
from jobloom.plans import salary_model
from jobloom.plans.cleaning import salaried
from jobloom.sources.tables import OutputFolder

MODEL = "salary_model"


def run(postings: DataFrame, output: OutputFolder) -> JobResult:
    """Write ``salary_predictions`` for all cleaned postings, then write and return ``salary_model_metrics``."""
    predictions = output.write(
        "salary_predictions", salary_model.predict_salaries(postings)
    )
    metrics = output.write(
        "salary_model_metrics", salary_model.evaluate_predictions(predictions)
    )
    metrics_row = metrics.first()
    return JobResult(metrics, metrics_row.asDict() if metrics_row else {})


def store_model(postings: DataFrame, output: OutputFolder) -> JobResult:
    """Fit the model on all salaried postings and save it as a single row in ``salary_model``.

    The table is empty if there are too few training rows.
    """
    training_count = salaried(postings).count()
    model = salary_model.SalaryModel.fit_all(
        salaried(postings), salary_model.BASELINE_FEATURES
    )
    placeholder_df = output.spark.range(
        0, int(training_count >= salary_model.MIN_SALARIED_POSTINGS), 1, 1
    )
    model_table = output.write(
        MODEL, placeholder_df.select(lit(model.to_json()).alias("model"))
    )
    return JobResult(model_table, {"training_rows": training_count})


def score(postings: DataFrame, model_path: str, output: OutputFolder) -> JobResult:
    """Score cleaned postings with the saved model and write ``scored_postings``. An empty model table gives no rows."""
    model_row = output.spark.read.parquet(model_path).first()
    if model_row:
        scored = salary_model.SalaryModel.from_json(model_row["model"]).score(postings)
    else:
        scored = postings.limit(0).withColumns(
            {"predicted_salary": lit(0.0), "has_unseen_value": lit(False)}
        )
    predictions = scored.select(
        "job_id", "salary_avg", "predicted_salary", "has_unseen_value"
    )
    table = output.write("scored_postings", predictions)
    metrics = table.agg(
        count("*").alias("scored_rows"),
        count_if("has_unseen_value").alias("with_unseen_values"),
    )
    return JobResult(table, metrics.first().asDict())


def write_employer_premiums(postings: DataFrame, output: OutputFolder) -> JobResult:
    """Write ``employer_premiums``: how much each employer pays above or below market for comparable postings."""
    table = output.write("employer_premiums", salary_model.employer_premiums(postings))
    return JobResult(table, {"employers": table.count()})
