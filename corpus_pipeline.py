"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The tables directory contains ``documents.parquet`` and, for the toxicity model, ``labels.parquet``. Each stage takes
the session, the previous stage's output, and that directory. Empty input produces empty output.
No stage truncates long texts, and every stage except the last passes extra columns through unchanged, regardless of
their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from jobloom.llm import pii, queries, simhash
from jobloom.llm.expressions import temp_column_name
from jobloom.scratch import stage_as_parquet
from jobloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no corpus language clearly. Duplicates get the same result."""
    return queries.train_language_model(docs).keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and duplicates get the same result."""
    return queries.train_toxicity_model(docs, sf_dir).keep_civil(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and empty texts count as duplicates of each other, so only one of them is kept.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity type labels. Null and empty texts are unchanged, and no rows are dropped.

    If an ``n_chars`` column exists, it is recomputed for the redacted texts.
    """
    original_col, (docs, candidates_col) = (
        temp_column_name(),
        pii.materialize_candidates(docs, "*"),
    )
    redacted = pii.fit_span_classifier(docs, candidates_col).redact(
        docs.withColumn(original_col, col("text")), candidates_col
    )
    if "n_chars" in docs.columns:
        length = when(col("text") != col(original_col), F.length("text")).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", length)
    return redacted.drop(original_col, candidates_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return the segments of the packed training sequences, with their ids.

    A null or empty text becomes one end-of-document token, long texts span multiple sequences, and duplicates are kept.
    """
    return queries.pack_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materialising each result in the shared checkpoint directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet. The output path must not already exist."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
