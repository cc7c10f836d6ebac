"""Generate a small landing folder with frequent edge cases. All data, including malformed messages, is synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
)
from tests.support.landing import (
    START,
    LandingFolder,
    FeedRecord,
    delivery,
    item,
    movement,
    order,
    scorecard,
    shipment,
)

# The last ID of each entity has no master record, and "X" is both a store ID and a warehouse ID.
_SUPPLIERS = ("SUP1", "SUP2", "SUP3", "SUPÅ", "SUP9")
_PRODUCTS = (*(f"P{i}" for i in range(1, 12)), "P99")
_WAREHOUSES = ("W1", "W2", "X", "W9")
_STORES = ("S1", "S2", "S3", "S4", "X", "S9")
_CUSTOMERS = (*(f"C{i}" for i in range(1, 9)), "", "C99")
_EDGE_CASE_VALUES = (
    None,
    "",
    " padded ",
    "12",
    -1,
    0,
    2.5,
    3_000_000_000,
    True,
    [1],
    {"a": 1},
)


def write_messy_landing(folder: Path, seed: int = 7) -> str:
    """Write randomized landing data to ``folder`` and return its path."""
    landing, rng = LandingFolder(folder), Random(seed)
    _write_random_masters(landing, rng)
    message_factories = {
        ORDER_FEED: _random_order,
        INVENTORY_FEED: _random_movement,
        SHIPMENT_FEED: _random_shipment,
        PERFORMANCE_FEED: _random_scorecard,
    }
    for feed, make_message in message_factories.items():
        records = []
        for offset in rng.sample(range(400), 300):
            arrival_time = START + timedelta(
                days=10 * rng.randrange(15), minutes=rng.choice([0, 0, 5, 20])
            )
            event_time = arrival_time.replace(minute=0) - timedelta(
                days=rng.choice([0, 0, 0, 10, 40])
            )
            message = make_message(rng, f"E{rng.randrange(700)}") | {
                "event_timestamp": event_time.isoformat()
            }
            records.append(
                FeedRecord(
                    _corrupt_message(rng, message),
                    arrival_time.isoformat(),
                    offset,
                    rng.randrange(2),
                )
            )
        records += rng.sample(records, 15)
        landing.send(feed, *records[:150])
        landing.send(feed, *records[150:])
    returns = [_random_return(rng, i) for i in range(80)]
    landing.land("product_returns", *returns, *returns[:5])
    return landing.path


def _write_random_masters(landing: LandingFolder, rng: Random) -> None:
    scores = (0.1, 0.79, 0.8, 0.9, 1.0)
    entity_specs = {
        "supplier": (
            _SUPPLIERS,
            {"reliability_score": scores, "quality_score": (*scores, float("nan"))},
        ),
        "product": (
            _PRODUCTS,
            {
                "unit_price": (0.0, 5.0, 500.0, -1.0),
                "supplier_id": _SUPPLIERS,
                "category": ("Home", " Toys", None),
            },
        ),
        "warehouse": (
            _WAREHOUSES,
            {
                "current_utilization_pct": (0.2, 0.6, 0.85),
                "capacity_units": (5, 9, 2**31),
            },
        ),
        "store": (
            _STORES,
            {
                "warehouse_id": _WAREHOUSES,
                "size_sq_m": (1, 3000, 10000),
                "store_type": ("MINI", None),
            },
        ),
        "customer": (
            _CUSTOMERS,
            {
                "loyalty_tier": (" Gold ", "tin", None),
                "customer_name": ("Åsa", " ", "Kim", None),
            },
        ),
    }
    updated_at_values = (
        "2026-01-01T00:00:00Z",
        "2026-01-01T01:00:00+01:00",
        "2026-05-01T00:00:00Z",
        "soon",
        None,
    )
    for entity, (ids, column_options) in entity_specs.items():
        records = [
            {
                f"{entity}_id": rng.choice([key, key, f" {key} "]),
                "updated_at": rng.choice(updated_at_values),
            }
            | {
                column: rng.choice(options)
                for column, options in column_options.items()
            }
            for key in ids[:-1] * 3
        ]
        landing.land(f"{entity}_master", *records, records[0], {f"{entity}_id": None})


def _random_order(rng: Random, event_id: str) -> dict:
    items = [
        item(
            f"I{rng.randrange(4)}",
            product_id=rng.choice(_PRODUCTS[2:]),
            quantity=(quantity := rng.choice([1, 2, 50])),
            line_total=rng.choice([10.0 * quantity, 10.0 * quantity, 9000.25]),
        )
        for _ in range(rng.randrange(4))
    ]
    return order(
        event_id,
        order_id=f"O{rng.randrange(200)}",
        customer_id=rng.choice(_CUSTOMERS),
        store_id=rng.choice(_STORES[1:]),
        order_channel=rng.choice(["store", "ecommerce", None]),
        order_total=sum(line["line_total"] for line in items),
        items=items,
    )


def _random_movement(rng: Random, event_id: str) -> dict:
    location_type, location_ids = rng.choice(
        [("store", _STORES), ("store", _STORES[:2]), ("warehouse", _WAREHOUSES)]
    )
    return movement(
        event_id,
        rng.choice([0, 10, 11, 20, 21, 30, 45]),
        product_id=rng.choice(_PRODUCTS[-7:]),
        location_type=location_type,
        location_id=rng.choice(location_ids),
        quantity_change=rng.choice([-5, 0, 7, None]),
        reserved_stock_after=rng.choice([0, 15]),
        safety_stock=rng.choice([10, 10, 10, 25]),
    )


def _random_shipment(rng: Random, event_id: str) -> dict:
    make_message, source_ids, destination_ids = rng.choice(
        [(shipment, _WAREHOUSES, _STORES), (delivery, _SUPPLIERS, _WAREHOUSES)]
    )
    return make_message(
        event_id,
        shipment_id=f"SH{rng.randrange(250)}",
        source_id=rng.choice(source_ids),
        destination_id=rng.choice(destination_ids),
        product_id=rng.choice(_PRODUCTS[3:]),
        quantity=rng.choice([1, 99, 100]),
        shipment_status=rng.choice(["delivered", "delayed"]),
        delay_days=rng.choice([0, 0, 1, 3, 7, 12]),
        actual_delivery_date=rng.choice(["2026-02-28", "2026-02-30", None]),
    )


def _random_scorecard(rng: Random, event_id: str) -> dict:
    supplier_id = rng.choice(_SUPPLIERS)
    failure_rate = {"SUP1": 0.0, "SUP2": 0.25}.get(supplier_id, 0.875)
    metrics = {
        "on_time_delivery_rate": 1 - failure_rate,
        "defect_rate": failure_rate,
        "avg_delay_days": 32 * failure_rate,
    }
    return scorecard(
        event_id, supplier_id=supplier_id, product_id=rng.choice(_PRODUCTS), **metrics
    )


def _random_return(rng: Random, index: int) -> dict:
    return {
        "return_id": f"R{index}",
        "order_id": rng.choice([f"O{rng.randrange(200)}", None]),
        "product_id": rng.choice(_PRODUCTS),
        "customer_id": rng.choice([*_CUSTOMERS, *["C2"] * 6, None]),
        "return_date": rng.choice([date(2026, 3, 1), date(2026, 5, 1), None]),
        "return_reason": rng.choice(["damaged", "OTHER: see the note", None]),
        "refund_amount": rng.choice([10.0, -4.0, 1e6, None]),
        "return_status": rng.choice(["approved", " REJECTED ", "pending", None]),
    }


def _corrupt_message(rng: Random, message: dict) -> dict | str | None:
    """Usually return the message unchanged; otherwise drop, add or replace one field, or return a malformed body."""
    random_value = rng.random()
    if random_value < 0.04:
        return rng.choice(
            [
                None,
                "",
                "  ",
                "no json",
                "[1]",
                "7",
                json.dumps(message)[:-9],
                json.dumps(message) + "x",
            ]
        )
    if random_value < 0.25:
        target = rng.choice(
            [
                message,
                message["payload"],
                message["payload"],
                *message["payload"].get("items", []),
            ]
        )
        field_name = rng.choice([*target, "extra"])
        target[field_name] = rng.choice(_EDGE_CASE_VALUES)
        if rng.random() < 0.2:
            del target[field_name]
    return message
