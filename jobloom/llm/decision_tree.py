"""Binary decision tree classifier trained on in-memory data using Gini impurity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize impurity (the first on ties), or None if no split reduces it."""
    n_samples, n_pos = len(labels), labels.sum()
    best_impurity = n_pos * (1 - n_pos / n_samples) - 1e-9
    best_split = None
    n_left = np.arange(1, n_samples)
    for feature, column in enumerate(features.T):
        order = np.argsort(column, kind="stable")
        values = column[order]
        n_pos_left = labels[order].cumsum()[:-1]
        impurity = n_pos_left * (1 - n_pos_left / n_left) + (n_pos - n_pos_left) * (
            1 - (n_pos - n_pos_left) / (n_samples - n_left)
        )
        impurity[
            (values[:-1] == values[1:])
            | (np.minimum(n_left, n_samples - n_left) < min_samples_leaf)
        ] = np.inf
        if impurity.min(initial=np.inf) < best_impurity:
            index = impurity.argmin()
            best_impurity = impurity[index] - 1e-9
            best_split = (feature, float(values[index : index + 2].mean()))
    return best_split


@dataclass(frozen=True)
class DecisionTree:
    """A leaf predicting ``verdict``, or a split routing values <= ``threshold`` to ``low`` and the rest to ``high``."""

    verdict: bool = False
    feature: int | None = None
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_samples_leaf: int,
    ) -> DecisionTree:
        """Fit a tree to boolean labels, independent of row order. A leaf predicts True only on a strict majority."""
        split = (
            _find_best_split(features, labels, min_samples_leaf)
            if max_depth and len(labels)
            else None
        )
        if split is None:
            return cls(bool(2 * labels.sum() > len(labels)))
        is_left = features[:, split[0]] <= split[1]
        left, right = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
            for mask in (is_left, ~is_left)
        )
        return left if left == right else cls(False, *split, left, right)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted label for each row."""
        predictions = np.full(len(features), self.verdict)
        if self.feature is not None:
            is_left = features[:, self.feature] <= self.threshold
            predictions[is_left] = self.low.predict(features[is_left])
            predictions[~is_left] = self.high.predict(features[~is_left])
        return predictions

    def describe(self, feature_names: Sequence[str], indent: str = "") -> str:
        """Format the decision rules as indented text using the given feature names."""
        if self.feature is None:
            return f"{indent}{self.verdict}\n"
        left, right = (
            child.describe(feature_names, indent + "  ")
            for child in (self.low, self.high)
        )
        return f"{indent}if {feature_names[self.feature]} <= {self.threshold:.3g}:\n{left}{indent}else:\n{right}"
