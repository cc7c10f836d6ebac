"""Logistic regression training and evaluation, shared by the stockout and return fraud models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from supplyweave.operators.relational import aggregate_by

_SCORE_BINS = 10_000


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 1e-3,
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label_col``, ignoring rows with a null label.

    Newton's method is deterministic and converges in a few passes. One all-zero example per class acts as a
    weak prior, so single-class or empty training data still produces a model.
    """
    labelled = examples.filter(f"{label_col} IS NOT NULL").selectExpr(
        *feature_cols, f"double({label_col}) AS label"
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        *(f"0D AS {name}" for name in feature_cols), "double(id)"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, predictionCol="probability"
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(labelled.union(prior))


def evaluate_classifier(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row with the count, positive rate, mean score and ROC AUC of the labelled rows.

    AUC is computed from a histogram of the scores, which bounds the size of the ranking step.
    """
    bins = aggregate_by(
        predictions.filter(f"{label_col} IS NOT NULL"),
        [f"floor({score_col} * {_SCORE_BINS}) AS bin"],
        f"count_if({label_col}) AS hits",
        f"count_if(NOT {label_col}) AS misses",
        f"sum({score_col}) AS score_sum",
    )
    ranked = bins.selectExpr(
        "*", "sum(misses) OVER (ORDER BY bin) - misses / 2 AS outscored"
    )
    return ranked.selectExpr(
        "coalesce(sum(hits + misses), 0) AS labelled_count",
        "sum(hits) / sum(hits + misses) AS true_share",
        "sum(score_sum) / sum(hits + misses) AS mean_score",
        "try_divide(sum(hits * outscored), double(sum(hits)) * sum(misses)) AS area_under_roc",
    )
