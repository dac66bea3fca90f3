"""Detect and mask PII with weak supervision, using only Spark column expressions.

Regex, gazetteer and context labelers vote on candidate spans. Votes are aggregated over the whole corpus, and
expectation-maximisation estimates each labeler's reliability and each span's probability of being PII from
the counts. These probabilities are the soft labels for the final classifier. No labelled text is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exp,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    shiftright,
    size,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from jobloom.functions.columns import nested_literal, let, string_array_literal
from jobloom.llm.expressions import build_struct, prefix_scan, temp_column_name
from jobloom.llm.logistic import fit_logistic, sigmoid
from jobloom.llm.pii_candidates import KINDS, LABELERS, EXTRA_FEATURES, find_candidates
from jobloom.scratch import stage_as_parquet

# Prior probability that a candidate is PII when all labelers abstain.
PRIOR_SHARE = 0.4
# Weight of a labeler's prior reliability: a pseudo-count plus a fraction of its votes, so it matters at any corpus size.
PRIOR_VOTES = 20
PRIOR_PART = 0.25

_UTF32_BOM = b"\x00\x00\xfe\xff"


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _shrink_to_prior(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    weight = PRIOR_VOTES + PRIOR_PART * trials
    return (successes + prior * weight) / (trials + weight)


def estimate_reliabilities(
    votes: np.ndarray, proven: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes and each vote pattern's probability of being PII.

    Uses expectation-maximisation, assuming independent labeler errors. ``counts`` is the number of candidates per
    pattern. ``proven`` patterns are known positives, which anchor the two classes. A pattern with a single vote has
    no agreement or conflict to measure, so it is excluded from the reliability estimate.
    """
    reliabilities = priors
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    while True:
        probs = np.where(
            proven, 1, sigmoid(_logit(PRIOR_SHARE) + votes @ _logit(reliabilities))
        )
        expected_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        previous = reliabilities
        reliabilities = _shrink_to_prior(
            expected_correct, counts @ (votes != 0), priors
        )
        if np.abs(reliabilities - previous).max() < 1e-9:
            return reliabilities, probs


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a candidate's kind, votes and extra features, with the estimated labeler reliabilities."""

    reliabilities: dict[str, float]
    kind_weights: tuple[float, ...]
    feature_weights: tuple[float, ...]

    def _chance(self, candidate: Column) -> Column:
        features = concat(candidate["votes"], candidate["traits"])
        terms = zip_with(
            features,
            nested_literal(self.feature_weights, "array<double>"),
            lambda x, weight: x * weight,
        )
        intercept = get(
            nested_literal(self.kind_weights, "array<double>"), candidate["kind"]
        )
        return 1 / (1 + exp(-aggregate(terms, intercept, lambda acc, term: acc + term)))

    def spans(self, candidates: Column, threshold: float = 0.5) -> Column:
        """Return PII spans in ``candidates``, sorted by start: ``kind``, ``start``, ``end``, ``proven`` and ``chance``.

        Offsets are zero-based code points, and the end is exclusive. Proven spans are always kept: e-mail addresses,
        IPv4 addresses, card numbers of 16 to 19 digits with a valid check digit, and international phone numbers
        of 8 to 15 digits. Others need a probability above ``threshold`` and are dropped if nested in another span.
        """
        kind_names = string_array_literal(kind.name for kind in KINDS)

        def score_candidate(candidate: Column) -> Column:
            start = candidate["start"]
            end = candidate["end"]
            proven = candidate["proven"]
            kind = get(kind_names, candidate["kind"])
            prob = when(proven, 1.0).otherwise(self._chance(candidate))
            span = build_struct(
                kind=kind, start=start, end=end, proven=proven, chance=prob
            )
            return build_struct(start=start, shortness=-end, doubt=~proven, span=span)

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                prefix_scan(spans["end"], greatest),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: span["proven"]
                    | (span["end"] > _max_previous_end(max_ends, i)),
                ),
            )

        accepted = F.filter(
            transform(candidates, score_candidate),
            lambda x: ~x["doubt"] | (x["span"]["chance"] > threshold),
        )
        return let(array_sort(accepted)["span"], drop_nested_spans)

    def find(
        self, documents: DataFrame, candidates_col: str | None = None
    ) -> DataFrame:
        """Add or replace the ``spans`` column with the PII spans detected in each full text.

        Null and empty texts have no spans, duplicate rows get identical spans, and empty input gives empty output.
        """
        return documents.withColumn(
            "spans", self.spans(_get_candidates_column(candidates_col))
        )

    def redact(
        self, documents: DataFrame, candidates_col: str | None = None
    ) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Nulls and all other data are unchanged."""
        spans = self.spans(_get_candidates_column(candidates_col))
        return documents.withColumn(
            "text", let(spans, lambda bound_spans: mask_spans(col("text"), bound_spans))
        )


def materialize_candidates(
    documents: DataFrame, *keep_cols: str
) -> tuple[DataFrame, str]:
    """Stage ``keep_cols`` and the PII candidates as Parquet, and return the DataFrame and candidates column name.

    Pass that name as ``candidates_col`` so that fitting and detection share a single scan of the texts.
    """
    candidates_col = temp_column_name()
    return (
        stage_as_parquet(
            documents.select(
                *keep_cols, _get_candidates_column(None).alias(candidates_col)
            )
        ),
        candidates_col,
    )


def _get_candidates_column(candidates_col: str | None) -> Column:
    return col(candidates_col) if candidates_col else find_candidates(col("text"))


def _max_previous_end(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return coalesce(get(max_ends, index - 1), lit(0))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind. ``spans`` must be sorted by start and may overlap."""

    def build_masked_text(precomputed: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be sliced without scanning from the start of the text.
        utf32_text = precomputed["wide"]
        max_ends = precomputed["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            mask = concat(
                slice_text(_max_previous_end(max_ends, i), span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["end"] > _max_previous_end(max_ends, i), mask)

        suffix = slice_text(array_max(max_ends), shiftright(length(utf32_text), 2))
        return concat(array_join(transform(spans, build_masked_segment), ""), suffix)

    precomputed = build_struct(
        wide=encode(text, "UTF-32"), reach=prefix_scan(spans["end"], greatest)
    )
    return when(size(spans) > 0, let(precomputed, build_masked_text)).otherwise(text)


def fit_span_classifier(
    documents: DataFrame, candidates_col: str | None = None
) -> SpanClassifier:
    """Fit a classifier on the candidates of all documents, falling back to the priors if there are none.

    Only the counts of distinct (kind, votes, traits) patterns are collected to the driver; the number of patterns
    is bounded by the labelers and does not grow with the corpus.
    """
    candidates = documents.select(
        inline_outer(_get_candidates_column(candidates_col))
    ).filter(col("kind").isNotNull())
    patterns = sorted(candidates.groupBy("kind", "votes", "traits").count().collect())
    table = np.array(
        [
            [count, kind, *votes, *extra_features]
            for kind, votes, extra_features, count in patterns
        ],
        int,
    )
    counts, kinds, features = np.split(
        table.reshape(-1, 2 + len(LABELERS) + len(EXTRA_FEATURES)), [1, 2], axis=1
    )
    votes = features[:, : len(LABELERS)]
    proven = votes[:, list(LABELERS).index("proof")] > 0
    priors = np.array(list(LABELERS.values()))
    reliabilities, probs = estimate_reliabilities(votes, proven, counts.ravel(), priors)

    init_weights = np.concatenate(
        [
            np.full(len(KINDS), _logit(PRIOR_SHARE)),
            _logit(reliabilities),
            np.zeros(len(EXTRA_FEATURES)),
        ]
    )
    inputs = np.hstack([kinds == np.arange(len(KINDS)), features])
    weights = fit_logistic(
        inputs, probs, counts.ravel(), init_weights, 1 + 0.01 * counts.sum()
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        tuple(weights[: len(KINDS)]),
        tuple(weights[len(KINDS) :]),
    )
