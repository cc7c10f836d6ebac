"""Helpers for building landing folders row by row. All records and messages are synthetic test data."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from supplyweave.sources.feeds import (
    FEEDS,
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
    Feed,
)

MISSING = object()
START = datetime(2026, 1, 10, 12, tzinfo=UTC)

_DEFAULT_TIMESTAMPS = {
    "created_at": "2025-01-01T00:00:00Z",
    "updated_at": "2026-01-01T00:00:00Z",
}
_DEFAULT_ADDRESS = {"country": "Norway", "city": "Oslo", "region": "North"}

# A valid default row for each non-feed landing table.
VALID_ROWS = {
    "supplier_master": {
        "supplier_id": "SUP1",
        "supplier_name": "Supplier",
        "country": "Norway",
        "region": "North",
        "supplier_type": "manufacturer",
        "lead_time_days": 5,
        "reliability_score": 1.0,
        "quality_score": 1.0,
        "contract_start_date": date(2025, 1, 1),
        "contract_end_date": date(2027, 1, 1),
        "preferred_supplier_flag": True,
        **_DEFAULT_TIMESTAMPS,
    },
    "product_master": {
        "product_id": "P1",
        "product_name": "Product",
        "category": "Home",
        "sub_category": "Kitchen",
        "brand": "Brand",
        "unit_price": 10.0,
        "unit_cost": 6.0,
        "supplier_id": "SUP1",
        "weight_kg": 1.0,
        "volume_m3": 0.1,
        "active_flag": True,
        **_DEFAULT_TIMESTAMPS,
    },
    "warehouse_master": {
        "warehouse_id": "W1",
        "warehouse_name": "Warehouse",
        **_DEFAULT_ADDRESS,
        "capacity_units": 1000,
        "current_utilization_pct": 0.5,
        **_DEFAULT_TIMESTAMPS,
    },
    "store_master": {
        "store_id": "S1",
        "store_name": "Store",
        **_DEFAULT_ADDRESS,
        "store_type": "standard",
        "size_sq_m": 500,
        "warehouse_id": "W1",
        **_DEFAULT_TIMESTAMPS,
    },
    "customer_master": {
        "customer_id": "C1",
        "customer_name": "Customer",
        "country": "Norway",
        "city": "Oslo",
        "customer_segment": "consumer",
        "loyalty_tier": "gold",
        "signup_date": date(2025, 1, 1),
        **_DEFAULT_TIMESTAMPS,
    },
    "product_returns": {
        "return_id": "R1",
        "order_id": "O1",
        "product_id": "P1",
        "customer_id": "C1",
        "store_id": "S1",
        "return_date": date(2026, 1, 20),
        "return_reason": "damaged",
        "refund_amount": 10.0,
        "return_status": "approved",
    },
}

_FEED_ARROW_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int32(),
        "msg_topic": pa.string(),
        "msg_timestamp": pa.timestamp("us", "UTC"),
        "msg_timestamp_type": pa.int32(),
        "msg_key": pa.string(),
        "msg_value": pa.binary(),
    }
)


@dataclass(frozen=True)
class FeedRecord:
    """A feed message with optional overrides for its arrival time, offset and partition."""

    message: dict | str | None
    at: str | None = None
    offset: int | None = None
    partition: int = 0


class LandingFolder:
    """A directory for each of the ten landing tables. Each write appends one Parquet file."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._sent = Counter()
        for feed in FEEDS:
            self.send(feed)
        for table in VALID_ROWS:
            self.land(table)

    def send(self, feed: Feed, *messages: FeedRecord | dict | str | None) -> None:
        """Append messages to a feed. By default, offsets are sequential and arrival times are one second apart."""
        rows = []
        for message in messages:
            record = message if isinstance(message, FeedRecord) else FeedRecord(message)
            text = (
                json.dumps(record.message)
                if isinstance(record.message, dict)
                else record.message
            )
            sequence_number = self._sent[feed]
            self._sent[feed] += 1
            arrival_time = (
                datetime.fromisoformat(record.at)
                if record.at
                else START + timedelta(seconds=sequence_number)
            )
            offset = sequence_number if record.offset is None else record.offset
            values = (
                offset,
                record.partition,
                feed.name,
                arrival_time,
                1,
                None,
                None if text is None else text.encode(),
            )
            rows.append(dict(zip(_FEED_ARROW_SCHEMA.names, values)))
        self._write(feed.name, pa.Table.from_pylist(rows, _FEED_ARROW_SCHEMA))

    def land(self, table: str, *changes: dict) -> None:
        """Append one row per dict in ``changes``, applying its overrides to the table's valid default row."""
        defaults = VALID_ROWS[table]
        schema = pa.Table.from_pylist([defaults]).schema
        self._write(
            table,
            pa.Table.from_pylist(
                [defaults | overrides for overrides in changes], schema
            ),
        )

    def land_sound_masters(self) -> None:
        """Write valid master records for supplier SUP1, product P1, warehouse W1, store S1 and customer C1."""
        for table in VALID_ROWS:
            if table.endswith("_master"):
                self.land(table, {})

    def _write(self, name: str, table: pa.Table) -> None:
        folder = self.folder / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet")


def item(order_item_id: str | None = "I1", **changes) -> dict:
    """Build an order line item."""
    defaults = {
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "line_total": 10.0,
    }
    return _drop_missing_fields({"order_item_id": order_item_id} | defaults | changes)


def order(event_id: str | None, **changes) -> dict:
    """Build an order message."""
    payload = {
        "order_id": f"O-{event_id}",
        "customer_id": "C1",
        "store_id": "S1",
        "order_channel": "store",
        "order_status": "paid",
        "payment_method": "card",
        "currency": "EUR",
        "order_total": 10.0,
        "items": [item()],
    }
    return _build_message(ORDER_FEED, event_id, payload, changes)


def movement(event_id: str | None, stock: int = 100, **changes) -> dict:
    """Build an inventory message. The reorder point defaults to 20 and the safety stock to 10."""
    payload = {
        "inventory_event_id": f"M-{event_id}",
        "product_id": "P1",
        "location_type": "store",
        "location_id": "S1",
        "movement_type": "sale",
        "quantity_change": -1,
        "stock_on_hand_after": stock,
        "reserved_stock_after": 0,
        "reorder_point": 20,
        "safety_stock": 10,
    }
    return _build_message(INVENTORY_FEED, event_id, payload, changes)


def shipment(event_id: str | None, **changes) -> dict:
    """Build a message for a shipment from warehouse W1 to store S1."""
    payload = {
        "shipment_id": f"SH-{event_id}",
        "shipment_type": "warehouse_to_store",
        "source_type": "warehouse",
        "source_id": "W1",
        "destination_type": "store",
        "destination_id": "S1",
        "product_id": "P1",
        "quantity": 10,
        "shipment_date": "2026-01-08",
        "expected_delivery_date": "2026-01-12",
        "actual_delivery_date": None,
        "shipment_status": "in_transit",
        "carrier": "UPS",
        "delay_days": 0,
    }
    return _build_message(SHIPMENT_FEED, event_id, payload, changes)


def delivery(event_id: str | None, **changes) -> dict:
    """Build a message for a shipment from supplier SUP1 to warehouse W1."""
    route = {
        "shipment_type": "supplier_to_warehouse",
        "source_type": "supplier",
        "source_id": "SUP1",
        "destination_type": "warehouse",
        "destination_id": "W1",
    }
    return shipment(event_id, **route | changes)


def scorecard(event_id: str | None, **changes) -> dict:
    """Build a supplier scorecard message with perfect metrics by default."""
    payload = {
        "performance_id": f"PF-{event_id}",
        "supplier_id": "SUP1",
        "product_id": "P1",
        "performance_month": "2025-12",
        "on_time_delivery_rate": 1.0,
        "defect_rate": 0.0,
        "avg_delay_days": 0.0,
        "fulfilled_quantity": 100,
        "rejected_quantity": 0,
        "risk_score": 0.0,
    }
    return _build_message(PERFORMANCE_FEED, event_id, payload, changes)


def _build_message(
    feed: Feed, event_id: str | None, payload: dict, changes: dict
) -> dict:
    """Wrap a payload in an envelope. Overrides apply to the envelope if it has that field, otherwise to the payload."""
    envelope = {
        "event_id": event_id,
        "event_type": feed.event_type,
        "event_version": "1.0",
        "event_timestamp": "2026-01-10T12:00:00Z",
        "source_system": feed.source_systems[0],
        "correlation_id": "trace",
        "payload": None,
    }
    payload_overrides = {
        name: value for name, value in changes.items() if name not in envelope
    }
    envelope_overrides = {
        name: value for name, value in changes.items() if name in envelope
    }
    return _drop_missing_fields(
        envelope
        | {"payload": _drop_missing_fields(payload | payload_overrides)}
        | envelope_overrides
    )


def _drop_missing_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not MISSING}
