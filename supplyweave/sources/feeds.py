"""Definitions and data contracts for the four event feeds.

These definitions are shared by the permissive parser, the silver expectations and strict schema validation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

FieldType = Literal["text", "timestamp", "date", "integer", "number", "object", "list"]

FEED_SCHEMA = (
    "msg_offset BIGINT, msg_partition INT, msg_topic STRING, msg_timestamp TIMESTAMP, "
    "msg_timestamp_type INT, msg_key STRING, msg_value BINARY"
)

# Maps each shipment type to its required (source type, destination type).
SHIPMENT_FLOWS = {
    "supplier_to_warehouse": ("supplier", "warehouse"),
    "warehouse_to_store": ("warehouse", "store"),
}


@dataclass(frozen=True)
class Field:
    """A required JSON field. Bounds are inclusive. ``fields`` holds the nested fields of an object or list element."""

    name: str
    kind: FieldType = "text"
    allowed: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None
    pattern: str | None = None
    nullable: bool = False
    fields: tuple[Field, ...] = ()


@dataclass(frozen=True)
class Feed:
    """A message topic and its event schema."""

    name: str
    bronze_table: str
    event_type: str
    source_systems: tuple[str, ...]
    payload: tuple[Field, ...]

    @property
    def envelope(self) -> tuple[Field, ...]:
        """The metadata fields common to all events, excluding the payload."""
        return (
            Field("event_id"),
            Field("event_type", allowed=(self.event_type,)),
            Field("event_version", allowed=("1.0",)),
            Field("event_timestamp", "timestamp"),
            Field("source_system", allowed=self.source_systems),
            Field("correlation_id"),
        )

    @property
    def message(self) -> Field:
        """The full message schema: envelope and payload."""
        return Field(
            "message",
            "object",
            fields=(*self.envelope, Field("payload", "object", fields=self.payload)),
        )

    def field(self, name: str) -> Field:
        """Look up an envelope or payload field by name."""
        return {field.name: field for field in self.envelope + self.payload}[name]


ORDER_FEED = Feed(
    name="order_feed",
    bronze_table="orders_events_raw",
    event_type="order_created",
    source_systems=("ecommerce", "pos"),
    payload=(
        Field("order_id"),
        Field("customer_id"),
        Field("store_id"),
        Field("order_channel", allowed=("store", "ecommerce", "mobile_app")),
        Field("order_status", allowed=("created", "paid", "cancelled")),
        Field("payment_method", allowed=("card", "invoice", "wallet", "gift_card")),
        Field("currency", allowed=("SEK", "EUR", "USD", "GBP")),
        Field("order_total", "number", minimum=0),
        Field(
            "items",
            "list",
            fields=(
                Field("order_item_id"),
                Field("product_id"),
                Field("quantity", "integer", minimum=1),
                Field("unit_price", "number", minimum=0),
                Field("discount_pct", "number", minimum=0, maximum=1),
                Field("line_total", "number", minimum=0),
            ),
        ),
    ),
)

INVENTORY_FEED = Feed(
    name="inventory_feed",
    bronze_table="inventory_events_raw",
    event_type="inventory_updated",
    source_systems=(
        "warehouse_management_system",
        "store_inventory_system",
        "pos",
        "ecommerce",
    ),
    payload=(
        Field("inventory_event_id"),
        Field("product_id"),
        Field("location_type", allowed=("warehouse", "store")),
        Field("location_id"),
        Field(
            "movement_type",
            allowed=(
                "sale",
                "return",
                "replenishment",
                "shipment_out",
                "shipment_in",
                "adjustment",
                "damage",
                "reservation",
                "reservation_release",
            ),
        ),
        Field("quantity_change", "integer"),
        Field("stock_on_hand_after", "integer", minimum=0),
        Field("reserved_stock_after", "integer", minimum=0),
        Field("reorder_point", "integer", minimum=0),
        Field("safety_stock", "integer", minimum=0),
    ),
)

SHIPMENT_FEED = Feed(
    name="shipment_feed",
    bronze_table="shipment_events_raw",
    event_type="shipment_created",
    source_systems=(
        "transport_management_system",
        "supplier_portal",
        "warehouse_management_system",
    ),
    payload=(
        Field("shipment_id"),
        Field("shipment_type", allowed=tuple(SHIPMENT_FLOWS)),
        Field("source_type", allowed=("supplier", "warehouse")),
        Field("source_id"),
        Field("destination_type", allowed=("warehouse", "store")),
        Field("destination_id"),
        Field("product_id"),
        Field("quantity", "integer", minimum=1),
        Field("shipment_date", "date"),
        Field("expected_delivery_date", "date"),
        Field("actual_delivery_date", "date", nullable=True),
        Field(
            "shipment_status", allowed=("created", "in_transit", "delivered", "delayed")
        ),
        Field(
            "carrier",
            allowed=("DHL", "PostNord", "DB Schenker", "Maersk", "UPS", "FedEx"),
        ),
        Field("delay_days", "integer", minimum=0),
    ),
)

PERFORMANCE_FEED = Feed(
    name="performance_feed",
    bronze_table="supplier_performance_events_raw",
    event_type="supplier_performance",
    source_systems=(
        "supplier_management_system",
        "procurement_system",
        "quality_management_system",
    ),
    payload=(
        Field("performance_id"),
        Field("supplier_id"),
        Field("product_id"),
        Field("performance_month", pattern="[0-9]{4}-[0-9]{2}"),
        Field("on_time_delivery_rate", "number", minimum=0, maximum=1),
        Field("defect_rate", "number", minimum=0, maximum=1),
        Field("avg_delay_days", "number", minimum=0),
        Field("fulfilled_quantity", "integer", minimum=0),
        Field("rejected_quantity", "integer", minimum=0),
        Field("risk_score", "number", minimum=0, maximum=1),
    ),
)

FEEDS = (ORDER_FEED, INVENTORY_FEED, SHIPMENT_FEED, PERFORMANCE_FEED)
