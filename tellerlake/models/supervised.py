"""Training, scoring and evaluation of regularized linear scorecards with predictions in [0, 1].

Each example has input columns, a label and a `split`; only 'train' rows are used for fitting. A
fitted model is a single SQL expression over the raw inputs, so scoring is one narrow projection
that handles nulls and unseen categories.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tellerlake.models.features import (
    make_add_columns_stage,
    term_bucket,
    category_terms,
    dampen_z_score,
    with_feature_vector,
    z_scores,
)
from tellerlake.models.store import save_model
from tellerlake.operators.aggregates import summarize
from tellerlake.operators.ranking import with_exclusive_prefix_sum
from tellerlake.session import run_concurrently
from tellerlake.sources.scratch import Workspace, workspace
from tellerlake.sources.warehouse import Warehouse

_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class Task:
    """The label, features and settings of a supervised learning task.

    Attributes:
        label: a boolean column if `classify`, otherwise a numeric column in [0, 1].
        numeric: SQL expressions for the numeric features, keyed by name.
        categorical: SQL expressions for the categorical features.
        ridge: the L2 regularization strength.
    """

    name: str
    key: str
    label: str
    prediction: str
    classify: bool
    numeric: Mapping[str, str]
    categorical: Sequence[str]
    ridge: float


def fit(task: Task, examples: DataFrame) -> PipelineModel:
    """Fit on the train split. The model's `transform` adds the prediction column to raw inputs."""
    train_df = examples.filter("split = 'train'")
    numeric_exprs = [
        dampen_z_score(z_score) for z_score in z_scores(train_df, task.numeric).values()
    ]
    term_exprs = category_terms(task.categorical)
    observed_df = train_df.selectExpr(
        f"array({', '.join(numeric_exprs)}) AS numeric",
        f"array({', '.join(term_exprs)}) AS terms",
        f"double({task.label}) AS label",
        "1D AS weight",
    )
    # Two low-weight pseudo-observations at the mean keep the fit defined on one-class or empty data.
    prior_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(numeric_exprs)})",
        "array()",
        "double(id)",
        f"{_PRIOR_WEIGHT}D",
    )
    estimator = (LogisticRegression if task.classify else LinearRegression)(
        weightCol="weight", regParam=task.ridge, tol=1e-4
    )
    model = estimator.fit(with_feature_vector(observed_df.union(prior_df)))

    numeric_coefs, bucket_coefs = np.split(
        model.coefficients.toArray(), [len(numeric_exprs)]
    )
    coefs_json = json.dumps(
        {bucket: coef for bucket, coef in enumerate(bucket_coefs.tolist()) if coef}
    )
    term_coef_sql = f"try_element_at(from_json('{coefs_json}', 'map<string, double>'), {term_bucket('term')})"
    margin_parts = [
        f"double('{model.intercept}')",
        *(
            f"double('{coef}') * {sql}"
            for coef, sql in zip(numeric_coefs, numeric_exprs, strict=True)
        ),
        f"aggregate(array({', '.join(term_exprs)}), 0D, (total, term) -> total + nvl({term_coef_sql}, 0))",
    ]
    margin = f"({' + '.join(margin_parts)})"
    formula = (
        f"1 / (1 + exp(-{margin}))"
        if task.classify
        else f"least(greatest({margin}, 0), 1)"
    )
    return PipelineModel([make_add_columns_stage([f"{formula} AS {task.prediction}"])])


def evaluate_holdout(task: Task, scored: DataFrame, scratch: Workspace) -> DataFrame:
    """Return one row with the count of labelled test rows and their `roc_auc` or `r_squared`."""
    test_df = scored.filter(f"split = 'test' AND {task.label} IS NOT NULL")
    if not task.classify:
        mse = f"avg(pow({task.prediction} - {task.label}, 2))"
        return summarize(
            test_df,
            test_rows="count(*)",
            r_squared=f"1 - try_divide({mse}, var_pop({task.label}))",
        )
    label_counts = summarize(
        test_df,
        ["split", task.prediction],
        positives=f"count_if({task.label})",
        negatives=f"count_if(NOT {task.label})",
    )
    mann_whitney_u = "sum(positives * (beaten + negatives / 2))"
    return summarize(
        with_exclusive_prefix_sum(
            label_counts, "split", task.prediction, "negatives", "beaten", scratch
        ),
        test_rows="coalesce(sum(positives + negatives), 0)",
        roc_auc=f"try_divide({mann_whitney_u}, double(sum(positives)) * sum(negatives))",
    )


def train_and_score(warehouse: Warehouse, task: Task, examples: DataFrame) -> DataFrame:
    """Train, save `<name>_model`, `<name>_scores` and `<name>_quality`, and return the scores."""

    def save_scores_and_metrics(scored: DataFrame, scratch: Workspace) -> DataFrame:
        output_df = scored.select(task.key, "split", task.label, task.prediction)
        scores = warehouse.save(f"{task.name}_scores", output_df)
        warehouse.save(f"{task.name}_quality", evaluate_holdout(task, scores, scratch))
        return scores

    with workspace(warehouse.spark) as scratch:
        staged_df = scratch.keep(examples)
        model = fit(task, staged_df)
        scored = model.transform(staged_df)
        scores, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: save_scores_and_metrics(scored, scratch),
                lambda: save_model(warehouse, task.name, model),
            ],
        )
    return scores
