"""Tests for the ML models: holdout accuracy, data leakage past the cutoff, and edge-case input."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from supplyweave.models import classifier, stockout
from supplyweave.operators.relational import create_literal_df
from supplyweave.plans import predictions
from supplyweave.plans.tables import TableResolver
from supplyweave.queries import planning
from supplyweave.queries.planning import FORECAST_DAY, RETURN_REVIEW_DAY
from supplyweave.sources.feeds import ORDER_FEED
from supplyweave.sources.lakehouse import Lakehouse
from tests.support.landing import item, order
from tests.support.results import assert_rows_equal, collect_records, rows

BEFORE_CUTOFF_FILTER = "event_timestamp < TIMESTAMP '2026-06-01T00:00:00Z'"


@pytest.fixture(scope="module")
def tables(spark, generated_dir):
    shared_tables = (
        "silver_orders",
        "silver_order_items",
        "silver_inventory_movements",
        "returns",
    )
    return TableResolver.landed(spark, generated_dir).sharing(*shared_tables)


def area_under_roc(records, label_col, score_col):
    """Return ROC AUC as the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        [row[score_col] for row in records if row[label_col] is label]
        for label in (True, False)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def test_forecast_beats_mean_baseline_without_data_leakage(spark, tables, lake):
    items_df = tables["silver_order_items"]
    forecast_df = predictions.forecast_demand(lake, items_df, FORECAST_DAY)
    recent_df = items_df.filter(
        f"{BEFORE_CUTOFF_FILTER} AND event_timestamp >= TIMESTAMP '2026-01-12T00:00:00Z'"
    )
    baseline_by_product = {
        product: units / 20
        for product, units in rows(recent_df.groupBy("product_id").sum("quantity"))
    }
    weekly_rows = rows(
        forecast_df, "product_id", "actual_quantity", "forecast_quantity"
    )
    model_error = sum(abs(forecast - actual) for _, actual, forecast in weekly_rows)
    baseline_error = sum(
        abs(baseline_by_product.get(product, 0) - actual)
        for product, actual, _ in weekly_rows
    )
    assert model_error < 0.95 * baseline_error
    reported_errors = rows(
        lake.read("ml/demand_forecast/quality"),
        "absolute_error",
        "baseline_absolute_error",
    )
    assert reported_errors == [pytest.approx((model_error, baseline_error))]

    history_only_df = predictions.forecast_demand(
        Lakehouse(spark), items_df.filter(BEFORE_CUTOFF_FILTER), FORECAST_DAY
    )
    assert_rows_equal(
        *(
            collect_records(df.drop("actual_quantity"))
            for df in (history_only_df, forecast_df)
        )
    )


def test_forecast_beats_baseline_with_thousands_of_products(spark, generated_dir, lake):
    planning.demand_forecast(
        spark, str(Path(generated_dir).with_name("sf0.1")), lake.root
    )
    (report,) = collect_records(lake.read("ml/demand_forecast/quality"))
    assert report["forecast_count"] >= 4 * 1_000
    assert report["absolute_error"] <= 0.95 * report["baseline_absolute_error"]


def test_forecast_uses_sales_older_than_baseline_window(spark, lake):
    weekly_sales = [
        (product, f"{FORECAST_DAY - timedelta(weeks=lag)}T12:00:00Z", 9)
        for product in "ab"
        for lag in range(1, 31)
    ]
    schema = "product_id STRING, event_timestamp TIMESTAMP, quantity INT"
    items_df = create_literal_df(
        spark,
        schema,
        [*weekly_sales, ("b", f"{FORECAST_DAY - timedelta(weeks=25)}T12:00:00Z", 20)],
    )
    forecast_df = predictions.forecast_demand(lake, items_df, FORECAST_DAY).filter(
        f"week_start = '{FORECAST_DAY}'"
    )
    (forecast_a, baseline_a), (forecast_b, baseline_b) = rows(
        forecast_df, "forecast_quantity", "baseline_quantity"
    )
    assert forecast_a != forecast_b and baseline_a == baseline_b == 9


def test_forecast_covers_four_weeks_for_each_product_with_history(spark, landing):
    sales = [
        ("ancient", "2019-01-01T00:00:00Z", 1),
        ("steady", "2026-05-31T23:59:59.999999Z", 2),
        ("steady", "2026-06-01T00:00:00Z", 3),
        ("steady", "2026-06-28T23:59:59Z", 4),
        ("steady", "2026-06-29T00:00:00Z", 5),
        ("new", "2026-06-02T00:00:00Z", 6),
        ("undated", None, 7),
    ]
    landing.send(
        ORDER_FEED,
        *(
            order(
                f"E{qty}",
                event_timestamp=ts,
                items=[item(product_id=product, quantity=qty)],
            )
            for product, ts, qty in sales
        ),
    )
    forecasts = rows(planning.demand_forecast(spark, landing.path))
    weeks = [date(2026, 6, day) for day in (1, 8, 15, 22)]
    assert forecasts[:4] == [("ancient", week, 0, 0.0) for week in weeks]
    assert [row[:3] for row in forecasts[4:]] == [
        ("steady", week, qty) for week, qty in zip(weeks, (3, 0, 0, 4))
    ]


def test_stockout_model_meets_auc_and_calibration_targets_without_data_leakage(
    spark, tables, lake
):
    movements_df = tables["silver_inventory_movements"]
    scored_df = predictions.predict_stockouts(lake, movements_df, FORECAST_DAY)
    auc = area_under_roc(collect_records(scored_df), stockout.LABEL, stockout.SCORE)
    (report,) = collect_records(lake.read("ml/stockout/quality"))
    assert auc > 0.85
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.001)
    assert report["mean_score"] == pytest.approx(report["true_share"], abs=0.05)

    saved_model = PipelineModel.load(lake.path("ml/stockout/model"))
    assert_rows_equal(
        collect_records(
            stockout.score(saved_model, stockout.examples(movements_df, FORECAST_DAY))
        ),
        collect_records(scored_df),
    )
    history_only_df = predictions.predict_stockouts(
        Lakehouse(spark), movements_df.filter(BEFORE_CUTOFF_FILTER), FORECAST_DAY
    )
    assert_rows_equal(
        *(
            collect_records(df.drop(stockout.LABEL))
            for df in (history_only_df, scored_df)
        )
    )


def test_rejected_returns_score_higher_without_label_leakage(spark, tables, lake):
    returns_df, *purchase_dfs = tables.fetch(
        "returns", "silver_orders", "silver_order_items"
    )
    scored_df = predictions.score_returns(
        lake, returns_df, *purchase_dfs, RETURN_REVIEW_DAY
    )
    assert scored_df.count() == returns_df.filter("return_date >= '2026-05-01'").count()
    assert (
        area_under_roc(collect_records(scored_df), "was_rejected", "fraud_score") > 0.78
    )

    masked_df = returns_df.withColumn(
        "return_status",
        expr("IF(return_date < '2026-05-01', return_status, 'pending')"),
    )
    masked_scored_df = predictions.score_returns(
        Lakehouse(spark), masked_df, *purchase_dfs, RETURN_REVIEW_DAY
    )
    assert_rows_equal(
        *(
            collect_records(df.drop("was_rejected"))
            for df in (masked_scored_df, scored_df)
        )
    )


@pytest.mark.parametrize(
    ("query", "greatest"),
    [
        (planning.demand_forecast, 1e9),
        (planning.stockout_prediction, 1),
        (planning.return_fraud_score, 1),
    ],
)
def test_models_handle_messy_and_empty_input(
    spark, messy_dir, landing, query, greatest
):
    predicted_values = [row[-1] for row in rows(query(spark, messy_dir))]
    assert predicted_values and all(
        0 <= value <= greatest for value in predicted_values
    )
    assert query(spark, landing.path).isEmpty()


def test_classifier_fits_single_class_training_data(spark):
    training_df = create_literal_df(
        spark, "size DOUBLE, outcome BOOLEAN", [(1.0, False), (2.0, False), (3.0, None)]
    )
    scored_df = classifier.fit(training_df, ["size"], "outcome").transform(training_df)
    assert all(
        0 <= probability < 0.5 for (probability,) in rows(scored_df, "probability")
    )
