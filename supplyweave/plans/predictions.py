"""Jobs that train a model, save it with its predictions, and report evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from supplyweave.functions.sql import literal
from supplyweave.models import classifier, demand, return_fraud, stockout
from supplyweave.session import run_concurrently
from supplyweave.sources.lakehouse import Lakehouse, materialise

log = logging.getLogger(__name__)


def forecast_demand(
    lake: Lakehouse, order_items_df: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast four weeks from the cutoff; record the tuned smoothing parameters, forecast error and baseline error."""
    weekly_units_df = materialise(demand.weekly_units(order_items_df, cutoff))
    history_spans = demand.history_spans(weekly_units_df)
    smoothing = demand.tune(weekly_units_df, history_spans)
    forecasts_df = lake.replace(
        "ml/demand_forecast/predictions",
        demand.forecast(weekly_units_df, cutoff, history_spans, smoothing),
    )
    param_exprs = (
        f"{literal(value)} AS {name}" for name, value in asdict(smoothing).items()
    )
    _write_model_metrics(
        lake,
        "demand_forecast",
        demand.evaluate_forecasts(forecasts_df).selectExpr("*", *param_exprs),
    )
    return forecasts_df


def predict_stockouts(
    lake: Lakehouse,
    movements_df: DataFrame,
    cutoff: date,
    training_snapshots: int = stockout.TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Train on outcomes before the cutoff and score each product-location pair for the following four weeks.

    Each pair contributes at most ``training_snapshots`` labelled rows to the training set.
    """
    snapshots_df = materialise(
        stockout.examples(movements_df, cutoff, training_snapshots=training_snapshots)
    )
    model = stockout.train(snapshots_df)
    return _save_model_and_scores(
        lake,
        "stockout",
        model,
        stockout.score(model, snapshots_df),
        stockout.LABEL,
        stockout.SCORE,
    )


def score_returns(
    lake: Lakehouse,
    returns_df: DataFrame,
    orders_df: DataFrame,
    order_items_df: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on fraud labels before the cutoff and score the returns on or after it."""
    features_df = materialise(
        return_fraud.build_features(returns_df, orders_df, order_items_df, cutoff)
    )
    model = return_fraud.train(features_df)
    scores_df = return_fraud.score(model, features_df)
    return _save_model_and_scores(
        lake, "return_fraud", model, scores_df, return_fraud.LABEL, return_fraud.SCORE
    )


def _save_model_and_scores(
    lake: Lakehouse,
    model_name: str,
    model: PipelineModel,
    scores_df: DataFrame,
    label_column: str,
    score_column: str,
) -> DataFrame:
    def save_scores() -> DataFrame:
        stored_df = lake.replace(f"ml/{model_name}/predictions", scores_df)
        _write_model_metrics(
            lake,
            model_name,
            classifier.evaluate_classifier(stored_df, label_column, score_column),
        )
        return stored_df

    def save_model() -> None:
        lake.replace_with(f"ml/{model_name}/model", model.save)

    return run_concurrently(lake.spark, save_scores, save_model)[0]


def _write_model_metrics(
    lake: Lakehouse, model_name: str, metrics_df: DataFrame
) -> None:
    log.info(
        "%s: %s",
        model_name,
        lake.replace(f"ml/{model_name}/quality", metrics_df).first().asDict(),
    )
