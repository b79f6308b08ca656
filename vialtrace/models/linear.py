"""Generalized linear models for a small number of numeric features.

With so few features, iteratively reweighted least squares (IRLS) converges in a few passes over the
data, and only a small matrix is collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, get, lit, pmod, xxhash64

from vialtrace.operators.scoring import compute_ranking_metrics
from vialtrace.operators.unions import union_all
from vialtrace.runtime import checkpoint, materialize, run_concurrently
from vialtrace.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Just enough regularization to keep coefficients finite under perfect separation.
L2_PENALTY = 1e-3
# Training converges once no coefficient changes by more than this.
TOLERANCE = 1e-2
PRIOR_WEIGHT = 0.5
NUM_FOLDS = 3


def fit(
    df: DataFrame, features: Sequence[str], label: Column, family: str = "binomial"
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM to the labelled rows. Features must be non-null doubles, with 0 as the neutral value.

    Identical rows are aggregated into one weighted row. A weak prior, one pseudo-observation of weight 0.5
    for each of the labels 0 and 1, keeps the fit defined when the input is empty or has a single class.
    """
    weighted = (
        df.filter(label.isNotNull())
        .groupBy(*features, label.cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    prior = df.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("label"), lit(PRIOR_WEIGHT).alias("weight")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = checkpoint(
        assembler.transform(union_all([weighted, prior]).fillna(0.0)).drop(*features)
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=L2_PENALTY, tol=TOLERANCE
    )
    # Normalize the weights: with large ones, Spark initializes at the labels, which is too extreme to converge.
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    return estimator.fit(train_df.withColumn("weight", col("weight") / total_weight))


def prediction(
    model: GeneralizedLinearRegressionModel, features: Sequence[str]
) -> Column:
    """Return the prediction as a column expression, avoiding per-row vectors. Binomial models give a probability."""
    terms = (
        col(name) * float(coef) for name, coef in zip(features, model.coefficients)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return (
        1 / (1 + exp(-linear_predictor))
        if model.getFamily() == "binomial"
        else linear_predictor
    )


def predict_out_of_fold(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: Column,
    output_col: str,
) -> DataFrame:
    """Add an out-of-fold probability to every row, so that a row's own label never leaks into its score.

    Rows are assigned to folds by a hash of the id, and each fold is scored by a model trained on the others.
    """
    df = materialize(df)
    fold_id = pmod(xxhash64(id_column), lit(NUM_FOLDS)).cast("int")

    def predict_fold(fold: int) -> Column:
        return prediction(fit(df.filter(fold_id != fold), features, label), features)

    fold_predictions = run_concurrently(df.sparkSession, predict_fold, range(NUM_FOLDS))
    return df.withColumn(output_col, get(array(*fold_predictions), fold_id))


def report(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Write a small DataFrame of metrics to the gold table ``<model_name>_quality`` and log each row."""
    for row in warehouse.store(f"{model_name}_quality", metrics).collect():
        log.info("%s: %s", model_name, row.asDict())


def compare_scores(
    scored: DataFrame,
    label_col: str,
    scores: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ranking metrics for several scores or flags on the labelled rows, one row per group and ``scorer``."""
    wide_df = scored.select(
        *by,
        col(label_col).alias("truth"),
        *[score.cast("double").alias(name) for name, score in scores.items()],
    )
    return compute_ranking_metrics(
        wide_df.unpivot([*by, "truth"], list(scores), "scorer", "score"),
        [*by, "scorer"],
    )
