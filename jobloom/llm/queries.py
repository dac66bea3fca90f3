"""Corpus operators with production settings, run over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from jobloom.functions.columns import string_array_literal
from jobloom.llm import (
    byte_bpe,
    language,
    licenses,
    packing,
    pii,
    simhash,
    toxicity,
    url_filter,
    vector_search,
)
from jobloom.llm.main_text import MainTextExtractor
from jobloom.llm.pii_candidates import KINDS
from jobloom.llm.token_alignment import TokenAligner, count_links, with_link_support
from jobloom.llm.toxicity_training import fit_toxicity_model
from jobloom.operators.tallies import create_literal_df
from jobloom.scratch import stage_as_parquet
from jobloom.sources.tables import repartition_if_small

URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUERY_EVERY, NEIGHBOURS = 100, 10


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = f"{folder}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def _resolve_tokenizer_path(name: str, tokenizer_folder: str | None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def train_toxicity_model(documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and the folder's ``labels`` table, holding out a third."""
    labels = documents.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return fit_toxicity_model(documents, labels.filter(~_is_toxicity_holdout()))


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train a language identification model with ``lang`` as the label, holding out a quarter of the documents."""
    return language.fit_language_model(documents.filter(~_is_language_holdout()))


def pack_training_sequences(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and add ``ids_crc32``, a checksum of each piece's token ids."""
    pieces = packing.pack_documents(
        documents,
        _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder),
        end_id=END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_sequences(
        spark.read.parquet(f"{folder}/documents.parquet")
    ).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and contributing terms."""
    documents = read_documents(spark, folder)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = train_toxicity_model(documents, folder).rate(documents)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted, "terms"
    )


def _listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then start."""

    def format_spans_of_kind(kind: Column) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return transform(
            matching_spans,
            lambda span: concat_ws(":", kind, span["start"], span["end"]),
        )

    return array_join(
        flatten(
            transform(
                string_array_literal(kind.name for kind in KINDS), format_spans_of_kind
            )
        ),
        ",",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII spans, plus all spans the classifier accepts."""
    documents, candidates = pii.materialize_candidates(
        read_documents(spark, folder), "doc_id"
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        pii.fit_span_classifier(documents, candidates)
        .find(documents, candidates)
        .select(
            "doc_id",
            *map(count_spans, ("email", "ip", "card", "phone")),
            sha2(_listed(validated_spans), 256).alias("base_sha256"),
            _listed(col("spans")).alias("spans"),
        )
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's multilingual BPE token count, with digests of its token ids and decoded text."""
    tokenizer = byte_bpe.ByteBpe(
        byte_bpe.read_ranks(_resolve_tokenizer_path(MULTILINGUAL_RANKS, None))
    )
    return tokenizer.round_trip(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by quantised inner product for each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", vector_search.quantise(col("embedding")).alias("vector")
    )
    return vector_search.search_top_k(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching license, if any, and the identifiers of all licenses it declares."""
    scanned = licenses.scan_licenses(read_documents(spark, folder))
    identifiers = array_join("licenses.license", ",").alias("licenses")
    return scanned.select("doc_id", "license", "family", "dice", identifiers)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, folder),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone, with a confidence score."""
    documents = read_documents(spark, folder)
    predictions = train_language_model(documents).identify(documents)
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's alignment between two tokenizers and the corpus frequency of its links."""
    aligner = TokenAligner(
        *(_resolve_tokenizer_path(name, None) for name in ALIGNED_TOKENIZERS)
    )
    aligned = aligner.align(
        read_documents(spark, folder).select("doc_id", "text"),
        ("n_a", "n_b", "links", "groups"),
    )
    digest = (
        when(col("n_a") > 0, sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )
    staged = stage_as_parquet(aligned.select("doc_id", "n_a", "n_b", "links", digest))
    num_links = size("links").cast("long")
    return with_link_support(staged, count_links(staged)).select(
        "doc_id",
        "n_a",
        "n_b",
        num_links.alias("n_groups"),
        num_links.alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, removing boilerplate such as menus, ads and comments."""
    path = f"{folder}/pages.parquet"
    pages = MainTextExtractor.starter(spark).extract(
        repartition_if_small(spark.read.parquet(path), path)
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
