"""Convert log records to bronze rows and parse bronze rows into typed events."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from supplyweave.functions.instants import parse_date, parse_timestamp
from supplyweave.functions.json_text import parse_mixed_array, parse_object
from supplyweave.functions.sql import literal
from supplyweave.sources.feeds import Feed, Field

LOG_POSITION_COLUMNS = ("eventhub_partition", "eventhub_offset")
ARRIVAL_TIME_COLUMN = "eventhub_enqueued_timestamp"
ARRIVAL_ORDER = (ARRIVAL_TIME_COLUMN, *LOG_POSITION_COLUMNS)
FEED_POSITION_ALIASES = (
    "eventhub_partition AS msg_partition",
    "eventhub_offset AS msg_offset",
)

# Maximum delay between event time and arrival time before a message is considered late.
ALLOWED_LATENESS_MINUTES = 10

BRONZE_SCHEMA = (
    "event_key STRING, raw_payload STRING, eventhub_name STRING, eventhub_partition INT, eventhub_offset BIGINT, "
    "eventhub_enqueued_timestamp TIMESTAMP, eventhub_timestamp_type INT, _event_type STRING, _source_system STRING, "
    "_ingestion_timestamp TIMESTAMP"
)


def to_bronze(
    records: DataFrame, feed: Feed, source_system: str = "azure_event_hubs"
) -> DataFrame:
    """Map batch or streaming log records to the bronze schema, adding ingestion metadata without parsing payloads."""
    return records.selectExpr(
        "msg_key AS event_key",
        "CAST(msg_value AS STRING) AS raw_payload",
        "msg_topic AS eventhub_name",
        "msg_partition AS eventhub_partition",
        "msg_offset AS eventhub_offset",
        "msg_timestamp AS eventhub_enqueued_timestamp",
        "msg_timestamp_type AS eventhub_timestamp_type",
        f"{literal(feed.event_type)} AS _event_type",
        f"{literal(source_system)} AS _source_system",
        "current_timestamp() AS _ingestion_timestamp",
    )


def parse_events(
    messages_df: DataFrame, feed: Feed, only: Collection[str] | None = None
) -> DataFrame:
    """Parse ``raw_payload``, adding a ``well_formed`` flag and one typed column per envelope and payload field.

    Malformed input never raises: text that is not a JSON object yields null for every field, and an unparseable
    value yields null for that field alone. ``only`` restricts parsing to the named fields.
    """
    envelope_fields = _filter_fields(feed.envelope, only)
    payload_field = Field(
        "payload", "object", fields=_filter_fields(feed.payload, only)
    )
    fields = (
        [*envelope_fields, payload_field] if payload_field.fields else envelope_fields
    )
    # Explode a one-element array so Catalyst does not inline the parse expression into every downstream filter.
    parsed_df = messages_df.selectExpr(
        "*", f"explode(array({parse_object('raw_payload', fields)})) AS event"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (event)",
        "event IS NOT NULL AS well_formed",
        *(_cast_field_expr(field) for field in envelope_fields),
        *(_cast_field_expr(field, payload_field) for field in payload_field.fields),
    )


def parse_envelopes(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per message with its feed, partition, offset and typed envelope fields."""
    field_names = [field.name for field in feed.envelope]
    return parse_events(bronze_df, feed, field_names).selectExpr(
        f"{literal(feed.name)} AS feed",
        *FEED_POSITION_ALIASES,
        "well_formed",
        *field_names,
    )


def _filter_fields(
    fields: tuple[Field, ...], names: Collection[str] | None
) -> tuple[Field, ...]:
    return tuple(field for field in fields if names is None or field.name in names)


def _cast_field_expr(field: Field, parent: Field | None = None) -> str:
    expr = f"event.{parent.name}.{field.name}" if parent else f"event.{field.name}"
    match field.kind:
        case "timestamp":
            expr = parse_timestamp(expr)
        case "date":
            expr = parse_date(expr)
        case "list":
            expr = f"coalesce({expr}, IF(event IS NULL, NULL, {parse_mixed_array('raw_payload', parent, field)}))"
    return f"{expr} AS {field.name}"
