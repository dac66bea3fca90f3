"""Linear salary models, trained and evaluated on an 80/20 train/test split of the salaried postings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    var_pop,
    when,
)

from jobloom.functions.columns import nested_literal, empty_to_null
from jobloom.functions.text import slug
from jobloom.operators.encoding import (
    compute_fill_values,
    indicator_labels,
    impute_nulls,
)
from jobloom.operators.feature_space import FeatureSpace
from jobloom.operators.linear import LeastSquares, LinearMap, fit_group_effects
from jobloom.operators.ranking import with_content_key
from jobloom.operators.sampling import holdout_condition
from jobloom.operators.tallies import create_literal_df
from jobloom.scratch import checkpoint, checkpoint_with_metrics
from jobloom.session import run_concurrently

TARGET = "salary_avg"
TEST_FRACTION = Fraction(1, 5)
# With fewer salaried postings than this, no model is fitted and the results are empty.
MIN_SALARIED_POSTINGS = 10
# Shrinks each employer's premium towards zero, equivalent to adding this many postings at the market salary.
PREMIUM_PENALTY = 5


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns: ``texts`` are one-hot encoded, ``lists`` multi-hot encoded, ``numbers`` used as is."""

    texts: tuple[str, ...]
    numbers: tuple[str, ...]
    lists: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature column names."""
        return (*self.texts, *self.numbers, *self.lists)

    def available_in(self, postings: DataFrame) -> FeatureSet:
        """Return the subset of features present in ``postings``."""
        groups = (self.texts, self.numbers, self.lists)
        return FeatureSet(
            *(
                tuple(name for name in names if name in postings.columns)
                for names in groups
            )
        )


BASELINE_FEATURES = FeatureSet(
    texts=("location", "company_type", "level"), numbers=("experience_years",)
)
FEATURES_WITH_SKILLS = replace(
    BASELINE_FEATURES,
    texts=(*BASELINE_FEATURES.texts, "remote_option"),
    lists=("skills_extracted",),
)
FEATURES_WITH_ROLE = replace(
    BASELINE_FEATURES, texts=(*BASELINE_FEATURES.texts, "job_title_group")
)
ALL_FEATURES = replace(
    FEATURES_WITH_SKILLS, texts=(*FEATURES_WITH_SKILLS.texts, "job_title_group")
)


def split_postings(
    postings: DataFrame, features: FeatureSet, seed: int = 42
) -> DataFrame:
    """Return job_id, the salary, the available features and a ``split`` column (train, test or unlabelled)."""
    columns = TARGET, *features.available_in(postings).columns
    keyed = (
        postings
        if "job_id" in postings.columns
        else with_content_key(postings.select(*columns), "job_id")
    )
    inputs, metrics = checkpoint_with_metrics(
        keyed.select("job_id", *columns), salaried=count(TARGET)
    )
    is_test = holdout_condition(
        inputs.filter(isnotnull(TARGET)), "job_id", TEST_FRACTION, seed
    )
    split = when(isnull(TARGET), "unlabelled").when(is_test, "test").otherwise("train")
    return inputs.withColumn("split", split).filter(
        lit(metrics["salaried"] >= MIN_SALARIED_POSTINGS)
    )


def _with_model_inputs(
    postings: DataFrame, features: FeatureSet, fill_values: Mapping[str, str | float]
) -> DataFrame:
    list_labels = (
        transform(coalesce(name, array()), partial(_list_label, name))
        for name in features.lists
    )
    numeric_values = array(
        *(name for name in features.numbers if name in fill_values)
    ).cast("array<double>")
    return impute_nulls(postings, fill_values).withColumns(
        {
            "labels": concat(indicator_labels(features.texts), *list_labels),
            "numbers": numeric_values,
        }
    )


def _list_label(column: str, entry: Column) -> Column:
    return concat(lit(f"{column}="), entry)


def _aggregate_weighted_points(
    train_df: DataFrame,
    features: FeatureSet,
    fill_values: Mapping[str, str | float],
    *keys: str,
) -> DataFrame:
    """Aggregate rows with identical features to their mean salary, weighted by count; the OLS fit is unchanged."""
    return checkpoint(
        _with_model_inputs(train_df, features, fill_values)
        .groupBy(*keys, "labels", "numbers")
        .agg(avg(TARGET).alias(TARGET), count("*").alias("weight"))
        .select(
            *keys,
            "labels",
            array_append("numbers", col(TARGET)).alias("numbers"),
            "weight",
        )
    )


def _build_regression(
    train_df: DataFrame, features: FeatureSet
) -> tuple[dict, FeatureSpace, LeastSquares]:
    """Return the fill values, feature space and least squares problem for the given salaried rows."""
    fill_values = compute_fill_values(train_df, features.texts, features.numbers)
    points = _aggregate_weighted_points(train_df, features, fill_values)
    space = FeatureSpace.of(
        points, [name for name in features.numbers if name in fill_values]
    )
    return (
        fill_values,
        space,
        LeastSquares(points, replace(space, numbers=[*space.numbers, TARGET])),
    )


@dataclass(frozen=True)
class SalaryModel:
    """An ordinary least squares model, with the fill values and categories learned from the training data."""

    features: FeatureSet
    fills: Mapping[str, str | float]
    space: FeatureSpace
    weights: LinearMap

    @classmethod
    def fit(cls, split_df: DataFrame, features: FeatureSet) -> SalaryModel:
        """Fit the model using only the rows that ``split_postings`` marked as train."""
        return cls.fit_all(split_df.filter(col("split") == "train"), features)

    @classmethod
    def fit_all(cls, train_df: DataFrame, features: FeatureSet) -> SalaryModel:
        """Fit the model on all given rows, using the minimum-norm solution if the fit is not unique."""
        features = features.available_in(train_df)
        fill_values, space, regression = _build_regression(train_df, features)
        return cls(features, fill_values, space, regression.fit())

    def to_json(self) -> str:
        """Serialise everything needed for scoring as human-readable JSON."""
        return json.dumps(
            {
                "features": asdict(self.features),
                "fills": self.fills,
                "space": asdict(self.space),
                "coefficients": self.weights.matrix[:, 0].tolist(),
                "intercept": self.weights.offset[0],
            },
            ensure_ascii=False,
        )

    @classmethod
    def from_json(cls, text: str) -> SalaryModel:
        """Deserialise a model written by ``to_json``."""
        payload = json.loads(text)
        features = FeatureSet(
            **{kind: tuple(names) for kind, names in payload["features"].items()}
        )
        weights = LinearMap(
            np.array(payload["coefficients"])[:, None], np.array([payload["intercept"]])
        )
        return cls(
            features, payload["fills"], FeatureSpace(**payload["space"]), weights
        )

    def score(self, postings: DataFrame) -> DataFrame:
        """Add predicted_salary, in VND, and has_unseen_value, which flags rows with a category not seen in training.

        Unseen categories do not contribute to the prediction. Null values and missing feature columns are imputed
        in the output.
        """
        missing = {
            name: lit(None)
            for name in self.features.columns
            if name not in postings.columns
        }
        is_indicator = np.arange(len(self.space)) < len(self.space.indicators)
        sums = self.space.linear_map(
            np.c_[self.weights.matrix, is_indicator], np.append(self.weights.offset, 0)
        )
        scored = _with_model_inputs(
            postings.withColumns(missing), self.features, self.fills
        ).withColumn("numbers", sums)
        salary = get("numbers", 0)
        known_label_count = get("numbers", 1)
        output_columns = {
            "predicted_salary": salary,
            "has_unseen_value": known_label_count < size("labels"),
        }
        return scored.withColumns(output_columns).drop("labels", "numbers")

    def effects(self, split_df: DataFrame) -> DataFrame:
        """Return feature, value, training_rows and effect: each category's effect in VND relative to its column's mode.

        A column's indicators are collinear with the intercept, so only differences between coefficients are meaningful.
        """
        categoricals = {
            name: col(name) for name in self.features.texts if name in self.fills
        }
        coefs = dict(zip(self.space.names, self.weights.matrix[:, 0]))
        baselines = nested_literal(
            {name: coefs[f"{name}={self.fills[name]}"] for name in categoricals},
            "map<string,double>",
        )
        train_df = impute_nulls(split_df.filter(col("split") == "train"), self.fills)
        counts = (
            train_df.select(
                explode(indicator_labels(list(categoricals))).alias("label")
            )
            .groupBy(array("label").alias("labels"))
            .agg(count("*").alias("training_rows"))
            .withColumn("numbers", array_repeat(lit(0.0), len(self.space.numbers)))
        )
        feature, value = (F.split(get("labels", 0), "=", 2)[index] for index in (0, 1))
        effect = (
            self.space.linear_map(self.weights.matrix, np.zeros(1))[0]
            - baselines[feature]
        )
        return counts.select(
            feature.alias("feature"),
            value.alias("value"),
            "training_rows",
            effect.alias("effect"),
        )


def predict_salaries(
    postings: DataFrame, features: FeatureSet = BASELINE_FEATURES
) -> DataFrame:
    """Return job_id, split, salary and predicted_salary for every posting, including those without a salary."""
    return _fit_and_score(split_postings(postings, features), features)


def _fit_and_score(split_df: DataFrame, features: FeatureSet) -> DataFrame:
    return (
        SalaryModel.fit(split_df, features)
        .score(split_df)
        .select("job_id", "split", TARGET, "predicted_salary")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Summarise ``predict_salaries`` output in one row: n_train, n_test, train_rmse, and test set mae, rmse and r2."""
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    error = col("predicted_salary") - col(TARGET)
    test_mse = avg(when(is_test, error * error))
    return predictions.agg(
        count_if(is_train).alias("n_train"),
        count_if(is_test).alias("n_test"),
        sqrt(avg(when(is_train, error * error))).alias("train_rmse"),
        avg(when(is_test, F.abs(error))).alias("mae"),
        sqrt(test_mse).alias("rmse"),
        (1 - try_divide(test_mse, var_pop(when(is_test, col(TARGET))))).alias("r2"),
    ).filter(col("n_test") > 0)


def compare_feature_sets(postings: DataFrame) -> DataFrame:
    """Evaluate models with and without work mode and skills on the same split. Requires skills_extracted."""
    split_df = split_postings(postings, FEATURES_WITH_SKILLS)

    def evaluate(name: str, features: FeatureSet) -> DataFrame:
        return evaluate_predictions(_fit_and_score(split_df, features)).select(
            lit(name).alias("feature_set"), "*"
        )

    tasks = partial(evaluate, "baseline", BASELINE_FEATURES), partial(
        evaluate, "with_skills", FEATURES_WITH_SKILLS
    )
    return reduce(DataFrame.union, run_concurrently(postings.sparkSession, *tasks))


def compute_feature_importance(postings: DataFrame) -> DataFrame:
    """Return each feature group's standalone r2, the full model's r2, and the drop in r2 when the group is removed.

    All models are fitted and evaluated in-sample on all salaried postings. The r2 columns are null unless there are
    at least two distinct salaries. Requires skills_extracted.
    """
    salaried, metrics = checkpoint_with_metrics(
        postings.select(TARGET, *ALL_FEATURES.columns).dropna(subset=TARGET),
        postings=count("*"),
        variance=when(F.min(TARGET) < F.max(TARGET), var_pop(TARGET)),
    )
    rows = {
        column: {
            "feature_group": column.removesuffix("_extracted"),
            "postings": metrics["postings"],
        }
        for column in ALL_FEATURES.columns
    }
    if metrics["variance"]:
        _, space, regression = _build_regression(salaried, ALL_FEATURES)
        groups = np.array([name.partition("=")[0] for name in space.names], object)
        r2_all = (
            regression.explained_variance(np.ones(len(groups), bool))
            / metrics["variance"]
        )
        for column, row in rows.items():
            var_alone, var_without = (
                regression.explained_variance(mask)
                for mask in (groups == column, groups != column)
            )
            row |= {"r2_alone": var_alone / metrics["variance"], "r2_all": r2_all}
            row["r2_loss"] = r2_all - var_without / metrics["variance"]
    schema = "feature_group string, postings bigint, r2_alone double, r2_all double, r2_loss double"
    return create_literal_df(postings.sparkSession, rows.values(), schema)


def employer_premiums(postings: DataFrame) -> DataFrame:
    """Return the salaried posting count, mean_salary and ``premium`` over the market salary (VND) per company_key.

    The market salary is modelled from role, level, location, company type and experience, and is fitted jointly with
    the premiums. Postings without a company contribute only to the market model.
    """
    company_key = empty_to_null(slug(col("company_name"))).alias("company_key")
    salaried = postings.dropna(subset=TARGET).select(
        company_key, TARGET, *FEATURES_WITH_ROLE.columns
    )
    salaried, metrics = checkpoint_with_metrics(salaried, postings=count("*"))
    fill_values = compute_fill_values(
        salaried, FEATURES_WITH_ROLE.texts, FEATURES_WITH_ROLE.numbers
    )
    points = _aggregate_weighted_points(
        salaried, FEATURES_WITH_ROLE, fill_values, "company_key"
    )
    space = FeatureSpace.of(
        points,
        [*(name for name in FEATURES_WITH_ROLE.numbers if name in fill_values), TARGET],
    )
    effects = fit_group_effects(points, space, "company_key", PREMIUM_PENALTY)
    has_enough_rows = lit(metrics["postings"] >= MIN_SALARIED_POSTINGS)
    return effects.toDF("company_key", "postings", "mean_salary", "premium").filter(
        has_enough_rows
    )
