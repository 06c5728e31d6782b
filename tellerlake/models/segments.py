"""Customer segmentation using k-means on age, credit score, income, deposits and debt."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tellerlake.models.features import make_add_columns_stage, log_amount, z_scores
from tellerlake.models.store import save_model
from tellerlake.session import run_concurrently
from tellerlake.sources.scratch import staged
from tellerlake.sources.warehouse import Warehouse

SEGMENTS = "customer_clusters"

_FEATURES = {
    "age": "age",
    "credit_score": "credit_score",
    "annual_income": log_amount("annual_income"),
    "total_deposit_balance": log_amount("total_deposit_balance"),
    "total_loan_outstanding": log_amount("total_loan_outstanding"),
}
_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in _FEATURES)


def fit_segments(
    customers: DataFrame, count: int = 6, num_runs: int = 3
) -> PipelineModel:
    """Fit feature scaling and k-means on the customers whose five inputs are all non-null.

    A single k-means run can converge to a poor local optimum, so the best of `num_runs` is kept.
    """
    complete_df = customers.filter(_COMPLETE)
    scaled_exprs = z_scores(complete_df, _FEATURES)
    stages = [
        make_add_columns_stage(
            f"{sql} AS _{name}" for name, sql in scaled_exprs.items()
        ),
        VectorAssembler(
            inputCols=[f"_{name}" for name in scaled_exprs], outputCol="features"
        ),
    ]
    features_df = PipelineModel(stages).transform(complete_df)
    estimators = [
        KMeans(k=count, seed=seed, maxIter=100, tol=0.02) for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    return PipelineModel(
        [*stages, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Return each customer's nearest cluster, or null if any input is missing."""
    return model.transform(customers).selectExpr(
        "customer_id",
        f"{_COMPLETE} AS complete",
        f"if({_COMPLETE}, prediction, NULL) AS cluster",
    )


def segment_customers(
    warehouse: Warehouse, customers: DataFrame, count: int = 6
) -> DataFrame:
    """Fit and save the segmentation model, then save and return the cluster assignments."""
    with staged(customers.select("customer_id", *_FEATURES)) as staged_df:
        if staged_df.filter(_COMPLETE).isEmpty():
            unassigned = staged_df.selectExpr(
                "customer_id", "false AS complete", "int(NULL) AS cluster"
            )
            return warehouse.save(SEGMENTS, unassigned)
        model = fit_segments(staged_df, count)
        assignments = assign_segments(model, staged_df)
        saved_df, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.save(SEGMENTS, assignments),
                lambda: save_model(warehouse, SEGMENTS, model),
            ],
        )
    return saved_df
