"""Train a toxicity model's lexicon, match confidences and calibration on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    log,
    octet_length,
    sequence,
    split,
    transform,
    xxhash64,
)

from jobloom.functions.columns import let
from jobloom.llm.expressions import valid_utf8_text, shingle_hashes
from jobloom.llm.lexicon import MASK, STEM_MARKER
from jobloom.llm.logistic import fit_logistic
from jobloom.llm.toxicity import SEED_TERMS, ToxicityModel, extract_distinct_words
from jobloom.operators.bounded import collect_at_most
from jobloom.operators.ranking import top_per_group
from jobloom.scratch import checkpoint_with_metrics, stage_as_parquet

# Every worker holds the lexicon in memory, so exceeding these limits on terms or spellings raises an error.
MAX_TERMS, MAX_SPELLINGS = 500_000, 2_000_000
# Minimum support and purity of a learned term. Purity is the toxic fraction of its occurrences, rescaled so that the
# base rate is 0 and always toxic is 1. An occurrence is a distinct word that the term matches in one example.
MIN_TOXIC_EXAMPLES = 2
MIN_PURITY = 0.5
# Minimum log-likelihood ratio of the toxic fraction against the base rate. Few words reach this by chance.
MIN_EVIDENCE = 8.0
# A spelling whose smoothed purity is below this gets zero confidence and scores as an ordinary word.
MIN_CONFIDENCE = 0.25
# Pseudo-count of the prior confidence, and regularization strength towards the initial coefficients.
PRIOR_EXAMPLES = 1.0
PRIOR_STRENGTH = 0.5

_NUM_MINHASHES = 3
_MAX_SHORT_STEM_LENGTH = 24
_EXAMPLES_PER_BATCH = 64


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    starter_terms: tuple[str, ...] = SEED_TERMS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Up to ``max_examples`` documents are sampled by ID hash, and near-duplicates are removed. Every word and stem
    with enough evidence is added to ``starter_terms``, regardless of length. Null labels are ignored, and conflicting
    labels resolve to 1. Returns the untrained model unless both toxic and clean examples are present.
    """
    size = octet_length("text") + 1
    examples, metrics = checkpoint_with_metrics(
        _deduplicate_examples(_sample_examples(documents, labels, max_examples)),
        rate=avg("toxic"),
        rate_by_size=F.sum(col("toxic") * size) / F.sum(size),
    )
    if not 0 < (metrics["rate"] or 0) < 1:
        return ToxicityModel.from_terms(starter_terms)
    terms = tuple(
        sorted(
            {
                *starter_terms,
                *_select_predictive_terms(examples, metrics["rate_by_size"]),
            }
        )
    )
    model = _fit_match_confidence(
        ToxicityModel.from_terms(terms), examples, metrics["rate"]
    )
    # Remove zero-confidence terms from the trie, or they would capture misspellings of similar terms.
    while not model.trust[:, 0].all():
        active_terms = tuple(compress(model.terms, model.trust[:, 0]))
        model = _fit_match_confidence(
            ToxicityModel.from_terms(active_terms), examples, metrics["rate"]
        )
    return _calibrate_model(model, examples)


def _sample_examples(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    toxic = col("toxic").cast("int")
    resolved_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    matched_labels = resolved_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(size)
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage_as_parquet(
        top_per_group(texts, ["doc_id"], ["text"], 1).drop("position")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value, so copies of a toxic text do not make all its words look toxic."""

    def compute_minhashes(shingles):
        return transform(
            sequence(lit(1), lit(_NUM_MINHASHES)),
            lambda seed: array_min(
                transform(shingles, lambda shingle: xxhash64(shingle, seed))
            ),
        )

    minhashes = let(shingle_hashes(split("text", r"\s+"), 5), compute_minhashes)
    deduplicated = examples.select("doc_id", "toxic", minhashes.alias("families"))
    for hash_index in range(_NUM_MINHASHES):
        deduplicated = deduplicated.withColumn("family", col("families")[hash_index])
        deduplicated = top_per_group(deduplicated, ["toxic", "family"], ["doc_id"], 1)
    return examples.join(
        broadcast(deduplicated.select("doc_id")), "doc_id", "left_semi"
    )


def _extract_long_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = {
            word
            for text in batch["text"]
            for word in extract_distinct_words(text.as_py())
            if len(word) > _MAX_SHORT_STEM_LENGTH
        }
        yield pa.record_batch({"word": pa.array(words, pa.string())})


def _find_long_stems(examples: DataFrame) -> dict[str, set[str]]:
    """Find long stems in the toxic examples, keyed by their first ``_MAX_SHORT_STEM_LENGTH`` characters.

    Only the longest common prefix of two words qualifies, as any other long stem matches the same toxic words as a
    longer term. This avoids generating every prefix of a very long word.
    """
    words = (
        examples.filter("toxic = 1")
        .mapInArrow(_extract_long_words, "word string")
        .distinct()
        .toArrow()["word"]
    )
    stems: dict[str, set[str]] = {}
    for stem in map(commonprefix, pairwise(sorted(words.to_pylist()))):
        if len(stem) > _MAX_SHORT_STEM_LENGTH:
            stems.setdefault(stem[:_MAX_SHORT_STEM_LENGTH], set()).add(stem)
    return stems


def _get_stems(word: str, long_stems: Mapping[str, set[str]]) -> list[str]:
    short_stems = [
        word[:end] + STEM_MARKER
        for end in range(1, min(len(word), _MAX_SHORT_STEM_LENGTH) + 1)
    ]
    return short_stems + [
        stem + STEM_MARKER
        for stem in long_stems.get(word[:_MAX_SHORT_STEM_LENGTH], ())
        if word.startswith(stem)
    ]


def _extract_candidate_terms(
    long_stems: Mapping[str, set[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's words and stems, with the number of distinct words each one matches in that example."""
    schema = pa.schema({"term": pa.string(), "words": pa.int32(), "toxic": pa.int32()})
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
            columns = {"term": [], "words": [], "toxic": []}
            for example in batch.slice(start, _EXAMPLES_PER_BATCH).to_pylist():
                words = [
                    word
                    for word in extract_distinct_words(example["text"])
                    if MASK not in word
                ]
                term_counts = Counter(
                    words
                    + [stem for word in words for stem in _get_stems(word, long_stems)]
                )
                columns["term"] += term_counts
                columns["words"] += term_counts.values()
                columns["toxic"] += [example["toxic"]] * len(term_counts)
            yield pa.record_batch(columns, schema=schema)


def _select_predictive_terms(examples: DataFrame, base_rate: float) -> list[str]:
    long_stems = _find_long_stems(examples)
    counts = (
        examples.mapInArrow(
            partial(_extract_candidate_terms, long_stems),
            "term string, words int, toxic int",
        )
        .groupBy("term")
        .agg(
            *map(
                expr,
                (
                    "sum(toxic) AS examples",
                    "sum(toxic * words) AS toxic",
                    "sum(words) AS uses",
                ),
            )
        )
    )
    toxic = col("toxic")
    clean = col("uses") - col("toxic")
    toxic_rate = toxic / col("uses")
    evidence = toxic * log(toxic_rate / base_rate) + coalesce(
        clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    meets_purity = toxic_rate >= base_rate + MIN_PURITY * (1 - base_rate)
    predictive_terms = counts.filter(
        (col("examples") >= MIN_TOXIC_EXAMPLES)
        & meets_purity
        & (evidence >= MIN_EVIDENCE)
    )
    toxic_counts = dict(
        collect_at_most(
            predictive_terms.select("term", "toxic"), MAX_TERMS, "learned lexicon"
        )
    )

    # A stem is redundant if a single word or longer stem accounts for all its toxic occurrences.
    term_stems = (
        (term, stem)
        for term in toxic_counts
        for stem in _get_stems(term.removesuffix(STEM_MARKER), long_stems)
    )
    redundant_stems = {
        stem
        for term, stem in term_stems
        if stem != term and toxic_counts.get(stem) == toxic_counts[term]
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _fit_match_confidence(
    model: ToxicityModel, examples: DataFrame, base_rate: float
) -> ToxicityModel:
    """Estimate the confidence of each term and match type from how far its toxic rate exceeds the base rate.

    A variant found mostly in clean examples is treated as an ordinary word and excluded from the estimate for real
    typos. Confidence is capped at that of the exact match, so obfuscating a harmless word does not make it toxic.
    """
    matches = model.read(examples).select("toxic", inline("matches"))
    variant_counts = matches.groupBy("match", "variant").agg(
        F.sum("toxic"), F.count("*")
    )
    ordinary_words, (toxic_counts, totals) = set(), np.zeros((2, model.trust.size))
    for match, variant, toxic, count in collect_at_most(
        variant_counts, MAX_SPELLINGS, "list of the terms' spellings"
    ):
        if variant and toxic < count * (base_rate + MIN_PURITY * (1 - base_rate)):
            ordinary_words.add(variant)
        else:
            toxic_counts[match] += toxic
            totals[match] += count
    confidence = (
        (toxic_counts - base_rate * totals) / (1 - base_rate)
        + PRIOR_EXAMPLES * model.trust.ravel()
    ) / (totals + PRIOR_EXAMPLES)
    confidence = np.where(confidence < MIN_CONFIDENCE, 0, confidence).reshape(
        model.trust.shape
    )
    return replace(
        model,
        trust=np.minimum(confidence, confidence[:, :1]),
        ordinary_words=model.ordinary_words | ordinary_words,
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    rows = model.read(examples).select("toxic", "features").collect()
    data = np.array(sorted([toxic, *features] for toxic, features in rows))
    coefficients = fit_logistic(
        data[:, 1:], data[:, 0], np.ones(len(data)), model.coefficients, PRIOR_STRENGTH
    )
    return replace(model, coefficients=coefficients)
