"""Predict the probability that a product falls to its safety stock at a location within the forecast horizon."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from supplyweave.functions.instants import utc_midnight
from supplyweave.models import classifier
from supplyweave.operators.gold.inventory import STOCK_KEY
from supplyweave.operators.relational import aggregate_by

LABEL = "became_critical"
SCORE = "stockout_probability"
TRAINING_SNAPSHOTS = 4

_RECENT_DAYS = 84
_HEADROOM = "greatest(now.stock - now.safety, 0)"

FEATURES = {
    "activity": "ln(1 + recent_movements)",
    "critical_share": "critical_movements / (movements + 2)",
    "low_share": "low_movements / (movements + 2)",
    "is_critical": "double(now.stock <= now.safety)",
    "is_low": "double(now.stock <= now.reorder)",
    "stock_over_safety": "ln((now.stock + 1) / (now.safety + 1))",
    "reorder_over_safety": "ln((now.reorder + 1) / (now.safety + 1))",
    "headroom": f"ln(1 + {_HEADROOM} / (now.reorder + 1))",
    "outflows_left": f"ln(1 + {_HEADROOM} / (mean_outflow + 1))",
    "weeks_left": f"ln(1 + {_HEADROOM} / (mean_outflow + 1) / (recent_movements + 1) * {_RECENT_DAYS} / 7)",
}


def examples(
    movements: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Build features and labels for each product and location at the cutoff and at earlier snapshots.

    ``days_back`` is 0 at the cutoff. Training snapshots are at least one full horizon earlier, so their
    labels are known by the cutoff and no future data leaks into training.
    """
    days_back = [
        0,
        *(
            horizon_days + step * horizon_days // 2
            for step in range(training_snapshots)
        ),
    ]
    snapshot_movements = movements.filter("event_timestamp IS NOT NULL").selectExpr(
        *STOCK_KEY,
        "double(quantity_change) AS change",
        "double(stock_on_hand_after) AS stock",
        "double(safety_stock) AS safety",
        "double(reorder_point) AS reorder",
        f"(unix_micros(event_timestamp) - unix_micros({utc_midnight(cutoff)})) / 86400e6 AS day",
        f"explode(array({', '.join(map(str, days_back))})) AS days_back",
    )
    before_snapshot = "day < -days_back"
    snapshot_stats = aggregate_by(
        snapshot_movements.filter(f"day < {horizon_days} - days_back"),
        [*STOCK_KEY, "days_back"],
        f"count_if({before_snapshot}) AS movements",
        f"count_if({before_snapshot} AND day >= -days_back - {_RECENT_DAYS}) AS recent_movements",
        f"count_if({before_snapshot} AND stock <= safety) AS critical_movements",
        f"count_if({before_snapshot} AND stock <= reorder) AS low_movements",
        f"coalesce(avg(IF({before_snapshot} AND change < 0, -change, NULL)), 0) AS mean_outflow",
        f"max(IF({before_snapshot}, struct(day, -stock, stock, safety, reorder), NULL)) AS now",
        f"bool_or(NOT {before_snapshot} AND stock <= safety) AS {LABEL}",
    )
    return snapshot_stats.filter("movements > 0").selectExpr(
        *STOCK_KEY,
        "days_back",
        LABEL,
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def train(snapshots: DataFrame) -> PipelineModel:
    """Fit the classifier on the snapshots before the cutoff."""
    return classifier.fit(snapshots.filter("days_back > 0"), list(FEATURES), LABEL)


def score(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Return the predicted probability and actual label for each product and location at the cutoff."""
    return model.transform(snapshots.filter("days_back = 0")).selectExpr(
        *STOCK_KEY, LABEL, f"probability AS {SCORE}"
    )
