"""Planning queries: sourcing, stock transfers, returns, forecasts and approximate dashboard metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplyweave.models.stockout import TRAINING_SNAPSHOTS
from supplyweave.plans import predictions
from supplyweave.plans.tables import TableResolver
from supplyweave.plans.update import build_gold_writers
from supplyweave.sources.lakehouse import Lakehouse

FORECAST_DAY = date(2026, 6, 1)
RETURN_REVIEW_DAY = date(2026, 5, 1)


def supplier_outage_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report the products, locations, customers and revenue that an outage at each supplier would affect."""
    return TableResolver.landed(spark, landing_dir)["supplier_outage_impact"]


def supplier_concentration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure how concentrated each product range's revenue is among few or risky suppliers."""
    return TableResolver.landed(spark, landing_dir)["supplier_concentration"]


def inventory_transfer_plan(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Allocate surplus warehouse stock to stores below their reorder point. Also writes the transfer orders."""
    return _build_transfer_resolver(spark, landing_dir, lake_dir).fetch(
        "inventory_transfer_plan", "inventory_transfer_orders"
    )[0]


def inventory_transfer_orders(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Generate the orders that fulfil the transfer plan, with a quantity per warehouse, store and product."""
    return _build_transfer_resolver(spark, landing_dir, lake_dir)[
        "inventory_transfer_orders"
    ]


def demand_forecast(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cutoff: date = FORECAST_DAY,
) -> DataFrame:
    """Forecast unit demand per product for the four weeks from the cutoff, and return it alongside actual sales."""
    order_items_df = TableResolver.landed(spark, landing_dir)["silver_order_items"]
    return predictions.forecast_demand(
        Lakehouse(spark, lake_dir), order_items_df, cutoff
    ).drop("baseline_quantity")


def stockout_prediction(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cutoff: date = FORECAST_DAY,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Predict the probability of falling to safety stock within four weeks of the cutoff, per product and location."""
    movements_df = TableResolver.landed(spark, landing_dir)[
        "silver_inventory_movements"
    ]
    return predictions.predict_stockouts(
        Lakehouse(spark, lake_dir), movements_df, cutoff, training_snapshots
    )


def return_fraud_score(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    cutoff: date = RETURN_REVIEW_DAY,
) -> DataFrame:
    """Predict the rejection probability of each return on or after the cutoff, training on earlier staff decisions."""
    resolver = TableResolver.landed(spark, landing_dir).sharing(
        "returns", "silver_order_items"
    )
    input_dfs = resolver.fetch("returns", "silver_orders", "silver_order_items")
    return predictions.score_returns(Lakehouse(spark, lake_dir), *input_dfs, cutoff)


def return_rate_anomalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find customers whose return rate is anomalously high given their purchase count."""
    return TableResolver.landed(spark, landing_dir)["return_rate_anomalies"]


def approx_product_reach(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute approximate distinct customer counts for each product, per month and overall."""
    return TableResolver.landed(spark, landing_dir)["approx_product_reach"]


def approx_delay_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate delay quantiles and delayed shipment value per carrier and shipment type."""
    return TableResolver.landed(spark, landing_dir)["approx_delay_quantiles"]


def _build_transfer_resolver(
    spark: SparkSession, landing_dir: str, lake_dir: str | None
) -> TableResolver:
    resolver = TableResolver.landed(spark, landing_dir).sharing("STOCKS")
    return resolver.storing(
        build_gold_writers(Lakehouse(spark, lake_dir), ["inventory_transfer_orders"])
    )
