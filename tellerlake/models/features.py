"""Feature engineering as SQL expressions that are persisted with the model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

# Number of feature hashing buckets. Every categorical value is hashed, however rare.
CATEGORY_BUCKETS = 1 << 15


def log_amount(column: str) -> str:
    """Return SQL for ln(1 + x), clipping negative amounts to 0 and preserving nulls."""
    return f"log1p(if({column} < 0, 0, {column}))"


def z_scores(df: DataFrame, features: Mapping[str, str]) -> dict[str, str]:
    """Return SQL that standardizes each feature using its mean and standard deviation in `df`.

    Nulls map to 0 (mean imputation), as do all values of a constant feature.
    """
    stats = df.selectExpr(
        *(
            f"struct(avg({sql}), stddev_pop({sql})) AS {name}"
            for name, sql in features.items()
        )
    ).first()
    scaled_exprs = {}
    for name, sql in features.items():
        mean, stddev = stats[name]
        z_score = f"coalesce(({sql} - double('{mean}')) / double('{stddev}'), 0)"
        scaled_exprs[name] = z_score if stddev else "0D"
    return scaled_exprs


def dampen_z_score(z_score: str) -> str:
    """Return SQL that is nearly the identity for typical z-scores and logarithmic for extreme ones.

    An outlier, such as a credit score of 0, keeps its rank but cannot dominate the model.
    """
    return f"2 * asinh({z_score} / 2)"


def category_terms(categorical_exprs: Iterable[str]) -> list[str]:
    """Return SQL that hashes the value of each categorical feature, including null."""
    return [
        f"xxhash64({index}, string({sql}))"
        for index, sql in enumerate(categorical_exprs)
    ]


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a `features` vector: the `numeric` array followed by hash bucket counts of `terms`."""
    stages = [
        HashingTF(inputCol="terms", outputCol="buckets", numFeatures=CATEGORY_BUCKETS),
        VectorAssembler(inputCols=["numeric", "buckets"], outputCol="features"),
    ]
    df = PipelineModel(stages).transform(
        df.withColumn("numeric", array_to_vector("numeric"))
    )
    # Clear the assembler's per-bucket metadata so that it is not serialized with every task.
    return df.withMetadata("features", {})


def term_bucket(term: str) -> str:
    """Return SQL for the bucket index, as a string, that `with_feature_vector` assigns to `term`."""
    return f"string(pmod(hash({term}), {CATEGORY_BUCKETS}))"


def make_add_columns_stage(select_exprs: Iterable[str]) -> SQLTransformer:
    """Return a pipeline stage that adds a column for each of `select_exprs`."""
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )
