"""Replenishment priority and recommended warehouse action.

Both are computed for each store-product pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.functions.sql import decision_table
from supplyweave.operators.gold.demand import PRODUCT_ATTRIBUTES, store_totals
from supplyweave.operators.gold.inventory import STOCK_KEY, STOCK_LEVELS
from supplyweave.operators.gold.shipments import HIGH_IMPACT
from supplyweave.operators.relational import join_dimension, aggregate_by

STORE_PRODUCT_KEY = ("store_id", "product_id")
REBALANCE = "rebalance_or_expedite_from_alternate_warehouse"

PRIORITY_AND_ACTION = decision_table(
    ("replenishment_priority", "warehouse_action"),
    (
        "stockout_risk_band = 'high' AND warehouse_utilization_band = 'high'",
        "urgent",
        REBALANCE,
    ),
    ("stockout_risk_band = 'high'", "urgent", "replenish_from_serving_warehouse"),
    ("stockout_risk_band = 'medium'", "planned", "schedule_replenishment"),
    ("high_impact_inbound_delay_count > 0", "monitor_delay", "track_inbound_shipment"),
    otherwise=("normal", "no_action"),
)

_IN_STORE = "location_type = 'store'"
_ROWS_PER_SALT_BUCKET = 256


def served_stores(stores: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Enrich each store with its serving warehouse's attributes, which are null if there is no match."""
    warehouse_dim = warehouses.selectExpr(
        "warehouse_id",
        "warehouse_name AS serving_warehouse_name",
        "country AS warehouse_country",
        "city AS warehouse_city",
        "region AS warehouse_region",
        "capacity_units AS warehouse_capacity_units",
        "current_utilization_pct AS warehouse_utilization_pct",
        "utilization_band AS warehouse_utilization_band",
    )
    return join_dimension(stores, warehouse_dim, "warehouse_id").selectExpr(
        "store_id",
        "store_name",
        "country AS store_country",
        "city AS store_city",
        "region AS store_region",
        "store_type",
        "store_size_band",
        "warehouse_id AS serving_warehouse_id",
        *warehouse_dim.columns[1:],
    )


def inbound_delays(delay_impacts: DataFrame) -> DataFrame:
    """Count inbound shipment events and delays per store and product, keyed by ``STOCK_KEY``."""
    return aggregate_by(
        delay_impacts.filter("destination_type = 'store'"),
        [
            "product_id",
            "destination_type AS location_type",
            "destination_id AS location_id",
        ],
        "count(*) AS inbound_shipment_count",
        "count_if(is_delayed) AS delayed_inbound_shipment_count",
        f"count_if({HIGH_IMPACT}) AS high_impact_inbound_delay_count",
    )


def store_replenishment(
    positions: DataFrame,
    stockout_risks: DataFrame,
    inbound: DataFrame,
    stores: DataFrame,
    store_sales: DataFrame,
) -> DataFrame:
    """Join store inventory positions to their stockout risks. ``stores`` is the output of ``served_stores``.

    Returns one row per store and product, unless movements tie for the latest timestamp: t ties fan out to
    t * t rows. Shipment and sales counts are null, not zero, when there are no matching records.
    """
    stock = positions.filter(_IN_STORE).selectExpr(
        *STOCK_KEY,
        "event_id",
        *PRODUCT_ATTRIBUTES[1:],
        *STOCK_LEVELS,
        "inventory_value_at_cost",
        "inventory_value_at_retail",
        "latest_inventory_event_timestamp",
    )
    risk = stockout_risks.filter(_IN_STORE).selectExpr(
        *STOCK_KEY,
        "event_id",
        "stockout_risk_band",
        "replenishment_gap",
        "total_outflow_quantity",
        "total_inflow_quantity",
        "movement_event_count",
        "last_movement_timestamp",
    )
    totals = store_totals(store_sales)
    stores_with_sales = stores.join(totals, "store_id", "full")
    enriched_stock = join_dimension(
        stock.selectExpr("*", "location_id AS store_id"), stores_with_sales, "store_id"
    )
    risk_with_inbound = risk.join(inbound, list(STOCK_KEY), "left")
    return _salted_join(enriched_stock, risk_with_inbound).selectExpr(
        *STORE_PRODUCT_KEY,
        *stores.columns[1:],
        *(
            name
            for name in (*stock.columns, *risk_with_inbound.columns)
            if name not in (*STOCK_KEY, "event_id")
        ),
        *totals.columns[1:],
        *PRIORITY_AND_ACTION,
    )


def store_needs(
    stockout_risks: DataFrame, inbound: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute per-store totals of the ``store_replenishment`` rows. ``stores`` is the output of ``served_stores``.

    Ties are weighted to avoid the join fan-out: if a store-product pair has t tied positions, the n in one
    risk band represent n * t rows.
    """
    per_band = aggregate_by(
        stockout_risks.filter(_IN_STORE),
        [*STOCK_KEY, "stockout_risk_band"],
        "count(*) AS in_band",
        "sum(stock_on_hand_after) AS on_hand",
        "sum(available_stock) AS available",
    )
    with_tie_counts = per_band.selectExpr(
        "*",
        "location_id AS store_id",
        f"sum(in_band) OVER (PARTITION BY {', '.join(STOCK_KEY)}) AS tied",
    )
    enriched = join_dimension(
        with_tie_counts.join(inbound, list(STOCK_KEY), "left"),
        stores,
        "store_id",
        "inner",
    )
    count_conditions = {
        "all_rows": "true",
        "urgent_rows": "replenishment_priority = 'urgent'",
        "planned_rows": "replenishment_priority = 'planned'",
        "waiting_rows": "replenishment_priority = 'monitor_delay'",
        "delayed_rows": "high_impact_inbound_delay_count > 0",
        "rebalance_rows": f"warehouse_action = '{REBALANCE}'",
    }
    return aggregate_by(
        enriched.selectExpr("*", *PRIORITY_AND_ACTION),
        ["store_id", "serving_warehouse_id"],
        "sum(tied * on_hand) AS total_stock_on_hand",
        "sum(tied * available) AS total_available_stock",
        *(
            f"sum(IF({condition}, tied * in_band, 0)) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )


def _salted_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``STOCK_KEY``, salting both sides to reduce skew. Both must have the same row count per key.

    Each key's cross product is split into blocks of bounded size that run in separate tasks. A row is hashed to
    one salt bucket and replicated across all buckets of the other side; a key with few ties has a single bucket.
    """

    def add_salt(df: DataFrame, hashed_column: str, exploded_column: str) -> DataFrame:
        bucket_count_expr = f"ceil(count(*) OVER (PARTITION BY {', '.join(STOCK_KEY)}) / {_ROWS_PER_SALT_BUCKET}) AS lines"
        return df.selectExpr("*", bucket_count_expr).selectExpr(
            "* EXCEPT (lines, event_id)",
            f"pmod(xxhash64(event_id), lines) AS {hashed_column}",
            f"explode(sequence(0, lines - 1)) AS {exploded_column}",
        )

    # The input is much smaller than the join output, so without an explicit count AQE would coalesce the partitions.
    salted_key = [*STOCK_KEY, "across", "down"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = add_salt(left, "across", "down").repartition(
        num_partitions, *salted_key
    )
    return salted_left.join(add_salt(right, "down", "across"), salted_key).drop(
        "across", "down"
    )
