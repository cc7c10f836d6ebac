"""Weekly demand forecasting with exponential smoothing, tuned by backtesting on the most recent weeks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from supplyweave.functions.instants import utc_midnight
from supplyweave.functions.sql import literal
from supplyweave.operators.relational import aggregate_by

BASELINE_WEEKS = 20
HORIZON_WEEKS = 4

_HALF_LIVES = (2, 3, 5, 8)
_MICROS_PER_WEEK = 7 * 86_400 * 1_000_000


@dataclass(frozen=True)
class SmoothingParams:
    """Exponential smoothing hyperparameters.

    The level is a weighted mean of past weeks whose weights halve every ``half_life`` weeks. ``momentum``
    extrapolates the level's deviation from the unweighted mean. ``offset`` shifts the forecast from the mean towards
    the median, which minimises absolute error for slow-moving products with no sales in most weeks.
    """

    half_life: int = 3
    momentum: float = 0.0
    offset: float = 0.0

    @property
    def formula(self) -> str:
        level_col = f"level_{self.half_life}"
        return f"greatest({level_col} + {self.momentum}D * ({level_col} - plain_mean) - {self.offset}D, 0D)"


PARAM_GRID = tuple(
    SmoothingParams(*values)
    for values in product(_HALF_LIVES, (0.0, 0.5, 1.0), (0.0, 0.5, 1.0, 1.5))
)


def weekly_units(order_items: DataFrame, cutoff: date) -> DataFrame:
    """Sum units per product for each week with sales, up to the forecast horizon. Week 0 starts at the cutoff."""
    week_expr = f"floor((unix_micros(event_timestamp) - unix_micros({utc_midnight(cutoff)})) / {_MICROS_PER_WEEK})"
    return aggregate_by(
        order_items.filter(f"{week_expr} < {HORIZON_WEEKS}"),
        ["product_id", f"int({week_expr}) AS week"],
        "sum(quantity) AS units",
    )


def history_spans(weekly_sales: DataFrame) -> dict[int, float]:
    """Return the effective number of weeks of sales history before each forecast origin.

    The origins are the cutoff and the starts of the two preceding horizons; those with no history are omitted.
    Weeks are weighted by sales volume, so a partial first week or an outlier order from years earlier adds little.
    """
    totals = aggregate_by(weekly_sales, ["week"], "double(sum(units)) AS units")
    origins_expr = (
        f"explode(array(0, {-HORIZON_WEEKS}, {-2 * HORIZON_WEEKS})) AS origin"
    )
    history = totals.selectExpr("*", origins_expr).filter("week < origin")
    return dict(
        aggregate_by(
            history, ["origin"], "pow(sum(units), 2) / sum(units * units)"
        ).collect()
    )


def tune(weekly_sales: DataFrame, spans: Mapping[int, float]) -> SmoothingParams:
    """Grid search for the parameters with the lowest backtest error over the two horizons before the cutoff.

    Errors are scaled by the expected noise at each product's volume, so a single bestseller cannot dominate.
    """
    backtest_spans = {origin: span for origin, span in spans.items() if origin < 0}
    if not backtest_spans:
        return SmoothingParams()
    predictions = _compute_levels(
        weekly_sales.filter("week < 0"), backtest_spans
    ).selectExpr(
        "plain_mean",
        "actuals",
        f"posexplode(array({', '.join(candidate.formula for candidate in PARAM_GRID)})) AS (candidate, guess)",
    )
    abs_error = " + ".join(
        f"abs(actuals[{week}] - guess)" for week in range(HORIZON_WEEKS)
    )
    errors = aggregate_by(
        predictions,
        ["candidate"],
        f"round(avg(({abs_error}) / sqrt(plain_mean + 1)), 9) AS error",
    )
    best = errors.orderBy("error", "candidate").first()
    return PARAM_GRID[best.candidate] if best else SmoothingParams()


def forecast(
    weekly_sales: DataFrame,
    cutoff: date,
    spans: Mapping[int, float],
    params: SmoothingParams,
) -> DataFrame:
    """Return the forecast, actual and moving-average baseline per horizon week for each product with sales history."""
    levels = _compute_levels(weekly_sales, {0: spans.get(0, 1.0)}).filter(
        "first_week < 0"
    )
    return levels.selectExpr(
        "*", "posexplode(actuals) AS (week, actual_quantity)"
    ).selectExpr(
        "product_id",
        f"date_add(DATE '{cutoff.isoformat()}', 7 * week) AS week_start",
        "actual_quantity",
        f"round({params.formula}, 9) AS forecast_quantity",
        "baseline_quantity",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "count(*) AS forecast_count",
        "sum(abs(forecast_quantity - actual_quantity)) AS absolute_error",
        "sum(abs(baseline_quantity - actual_quantity)) AS baseline_absolute_error",
    )


def _compute_levels(weekly_sales: DataFrame, spans: Mapping[int, float]) -> DataFrame:
    """Compute historical means, smoothed levels and horizon actuals for each product and forecast origin."""
    past_units = "IF(week < origin, units, 0)"
    level_exprs = []
    for half_life in _HALF_LIVES:
        decay = literal(0.5 ** (1 / half_life))
        weighted_sum = (
            f"sum(IF(week < origin, units * pow({decay}, origin - 1 - week), 0))"
        )
        level_exprs.append(
            f"{weighted_sum} * (1 - {decay}) / (1 - pow({decay}, span)) AS level_{half_life}"
        )
    origins_expr = ", ".join(
        f"struct({origin} AS origin, {literal(span)} AS span)"
        for origin, span in spans.items()
    )
    actual_exprs = (
        f"sum(IF(week = origin + {step}, units, 0))" for step in range(HORIZON_WEEKS)
    )
    return aggregate_by(
        weekly_sales.selectExpr("*", f"inline(array({origins_expr}))"),
        ["product_id", "origin", "span"],
        "min(week) AS first_week",
        f"sum({past_units}) / span AS plain_mean",
        f"sum(IF(week >= origin - {BASELINE_WEEKS}, {past_units}, 0)) / {BASELINE_WEEKS} AS baseline_quantity",
        *level_exprs,
        f"array({', '.join(actual_exprs)}) AS actuals",
    )
