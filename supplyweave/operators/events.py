"""Build the five silver event tables: parse, deduplicate by earliest arrival, then apply the expectations.

The order matters. A resent message never replaces the first occurrence, even if the original is invalid and
the resend corrects it. This keeps the tables append-only and independent of how the feed was batched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from supplyweave.functions.sql import (
    all_true,
    failed_conditions,
    literal,
    not_null,
    is_in,
)
from supplyweave.operators.messages import (
    ARRIVAL_ORDER,
    ARRIVAL_TIME_COLUMN,
    LOG_POSITION_COLUMNS,
    parse_events,
)
from supplyweave.operators.relational import first_per_key, union_all
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
    SHIPMENT_FLOWS,
    Feed,
)

LOG_COLUMNS = ("eventhub_name", *LOG_POSITION_COLUMNS, ARRIVAL_TIME_COLUMN)

_LOG_TYPES = (StringType(), IntegerType(), LongType(), TimestampType())
_FIELD_TYPES = {
    "text": StringType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "integer": IntegerType(),
    "number": DoubleType(),
}


@dataclass(frozen=True)
class EventTable:
    """Definition of a silver table with one row per event, or per element of the ``per_element_of`` array if set.

    ``checks`` maps a column or flow to a SQL predicate that each row must satisfy; a null result fails the check.
    """

    name: str
    feed: Feed
    payload_columns: tuple[str, ...]
    hash_column: str
    hashed_columns: tuple[str, ...]
    checks: Mapping[str, str]
    key: tuple[str, ...] = ("event_id",)
    per_element_of: str | None = None

    @property
    def expectations(self) -> dict[str, str]:
        """The SQL predicates, keyed by rule name."""
        return {f"valid_{name}": condition for name, condition in self.checks.items()}

    @property
    def parsed_fields(self) -> tuple[str, ...]:
        """The envelope and payload fields required to build the table."""
        array_fields = (self.per_element_of,) if self.per_element_of else ()
        return (
            *(field.name for field in self.feed.envelope),
            *self.payload_columns,
            *array_fields,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's column names, excluding the record hash and audit timestamps."""
        return tuple(self._column_types())

    def schema(self, *timestamp_columns: str) -> StructType:
        """Return the table's declared schema with the given timestamp columns appended."""
        types = (
            self._column_types()
            | {self.hash_column: StringType()}
            | dict.fromkeys(timestamp_columns, TimestampType())
        )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def _column_types(self) -> dict[str, DataType]:
        element_fields = (
            self.feed.field(self.per_element_of).fields if self.per_element_of else ()
        )
        fields = (
            *self.feed.envelope,
            *map(self.feed.field, self.payload_columns),
            *element_fields,
        )
        return {field.name: _FIELD_TYPES[field.kind] for field in fields} | dict(
            zip(LOG_COLUMNS, _LOG_TYPES)
        )


def _scalar_fields(feed: Feed) -> tuple[str, ...]:
    return tuple(field.name for field in feed.payload if field.kind != "list")


def _schema_checks(feed: Feed, *columns: str) -> dict[str, str]:
    """Build predicates that enforce each column's allowed values, pattern or range from the producers' schema."""
    checks = {}
    for field in map(feed.field, columns):
        if field.allowed:
            checks[field.name] = is_in(field.name, field.allowed)
        elif field.pattern:
            checks[field.name] = rf"{field.name} RLIKE r'^{field.pattern}\z'"
        elif field.maximum is None:
            checks[field.name] = f"{field.name} >= {field.minimum}"
        else:
            checks[field.name] = (
                f"{field.name} >= {field.minimum} AND {field.name} <= {field.maximum}"
            )
    return checks


ORDERS = EventTable(
    name="silver_orders",
    feed=ORDER_FEED,
    payload_columns=_scalar_fields(ORDER_FEED),
    hash_column="event_record_hash",
    hashed_columns=("event_id", "order_id"),
    checks=not_null("event_id", "order_id", "customer_id", "store_id")
    | _schema_checks(ORDER_FEED, "event_type", "order_total"),
)

ORDER_ITEMS = EventTable(
    name="silver_order_items",
    feed=ORDER_FEED,
    payload_columns=("order_id", "customer_id", "store_id"),
    per_element_of="items",
    key=("event_id", "order_item_id"),
    hash_column="order_item_record_hash",
    hashed_columns=("event_id", "order_item_id"),
    checks=not_null("event_id", "order_id", "order_item_id", "product_id")
    | {"quantity": "quantity > 0", "line_total": "line_total >= 0"},
)

INVENTORY_MOVEMENTS = EventTable(
    name="silver_inventory_movements",
    feed=INVENTORY_FEED,
    payload_columns=_scalar_fields(INVENTORY_FEED),
    hash_column="inventory_record_hash",
    hashed_columns=(
        "event_id",
        "inventory_event_id",
        "product_id",
        "location_type",
        "location_id",
    ),
    checks=not_null(
        "event_id", "inventory_event_id", "product_id", "location_id", "movement_type"
    )
    | _schema_checks(INVENTORY_FEED, "event_type", "location_type")
    | _schema_checks(
        INVENTORY_FEED,
        "stock_on_hand_after",
        "reserved_stock_after",
        "reorder_point",
        "safety_stock",
    ),
)

SHIPMENTS = EventTable(
    name="silver_shipments",
    feed=SHIPMENT_FEED,
    payload_columns=_scalar_fields(SHIPMENT_FEED),
    hash_column="shipment_record_hash",
    hashed_columns=(
        "event_id",
        "shipment_id",
        "product_id",
        "source_id",
        "destination_id",
    ),
    checks=not_null(
        "event_id", "shipment_id", "source_id", "destination_id", "product_id"
    )
    | _schema_checks(
        SHIPMENT_FEED,
        "event_type",
        "shipment_type",
        "source_type",
        "destination_type",
        "shipment_status",
    )
    | _schema_checks(SHIPMENT_FEED, "quantity", "delay_days")
    | {
        f"{flow}_flow": f"shipment_type != '{flow}' OR (source_type = '{source}' AND destination_type = '{target}')"
        for flow, (source, target) in SHIPMENT_FLOWS.items()
    },
)

SUPPLIER_PERFORMANCE = EventTable(
    name="silver_supplier_performance",
    feed=PERFORMANCE_FEED,
    payload_columns=_scalar_fields(PERFORMANCE_FEED),
    hash_column="supplier_performance_record_hash",
    hashed_columns=(
        "event_id",
        "performance_id",
        "supplier_id",
        "product_id",
        "performance_month",
    ),
    checks=not_null("event_id", "performance_id", "supplier_id", "product_id")
    | _schema_checks(
        PERFORMANCE_FEED,
        "event_type",
        "performance_month",
        "on_time_delivery_rate",
        "defect_rate",
    )
    | _schema_checks(
        PERFORMANCE_FEED,
        "avg_delay_days",
        "fulfilled_quantity",
        "rejected_quantity",
        "risk_score",
    ),
)

EVENT_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    INVENTORY_MOVEMENTS,
    SHIPMENTS,
    SUPPLIER_PERFORMANCE,
)


def parse_events_for_tables(bronze: DataFrame, *tables: EventTable) -> DataFrame:
    """Parse the fields required by ``tables``, which must share a feed, keeping log position and ingestion time."""
    fields = dict.fromkeys(name for table in tables for name in table.parsed_fields)
    return parse_events(bronze, tables[0].feed, fields).selectExpr(
        *fields, *LOG_COLUMNS, "_ingestion_timestamp"
    )


def deduplicate_events(
    events: DataFrame,
    table: EventTable,
    seen_keys: DataFrame | None = None,
    deduplicate_fn: Callable[
        [DataFrame, Sequence[str], Sequence[str]], DataFrame
    ] = first_per_key,
) -> DataFrame:
    """Keep the earliest-arriving parsed event or array element for each key, regardless of validity.

    Keys in ``seen_keys`` are excluded. They enter the same shuffle as rows with a null arrival time, so they
    sort first and take precedence over new occurrences. ``deduplicate_fn`` must be equivalent to ``first_per_key``.
    """
    order_by = ARRIVAL_ORDER
    if table.per_element_of:
        exploded = events.selectExpr(
            "*", f"posexplode({table.per_element_of}) AS (list_place, element)"
        )
        events = exploded.selectExpr(
            f"* EXCEPT ({table.per_element_of}, element)", "element.*"
        )
        order_by = (*ARRIVAL_ORDER, "list_place")
    if seen_keys is None:
        return deduplicate_fn(events, table.key, order_by)
    candidates = union_all([events, seen_keys], allow_missing_columns=True)
    return deduplicate_fn(candidates, table.key, order_by).filter(
        f"{ARRIVAL_TIME_COLUMN} IS NOT NULL"
    )


def failed_rules(table: EventTable) -> str:
    """Return a SQL expression for the sorted, comma-separated names of the expectations that a row fails."""
    return failed_conditions(table.expectations)


def is_valid(table: EventTable) -> str:
    """Return a SQL predicate that is true if a row meets all expectations and false otherwise."""
    return all_true(table.checks.values())


def record_hash(table: EventTable) -> str:
    """Return a SQL expression for the table's hash column, the SHA-256 of a row's identifiers."""
    return f"sha2(concat_ws('||', {', '.join(table.hashed_columns)}), 256) AS {table.hash_column}"


def silver_events(bronze: DataFrame, table: EventTable) -> DataFrame:
    """Build a silver table from the full bronze table. The streaming load writes the same rows."""
    return valid_first_copies(parse_events_for_tables(bronze, table), table)


def valid_first_copies(parsed: DataFrame, table: EventTable) -> DataFrame:
    """Deduplicate and validate already parsed messages, producing the same rows as ``silver_events``."""
    return (
        deduplicate_events(parsed, table)
        .filter(is_valid(table))
        .selectExpr(*table.columns, record_hash(table))
    )


def expectation_counts(
    deduplicated: DataFrame, table: EventTable, known_valid: DataFrame | None = None
) -> DataFrame:
    """Count passes and failures per expectation in one scan. ``known_valid`` rows pass without being rechecked."""
    rules = table.expectations
    failure_flags = deduplicated.selectExpr(
        *(f"({condition}) IS NOT TRUE AS {name}" for name, condition in rules.items())
    )
    if known_valid is not None:
        failure_flags = failure_flags.union(
            known_valid.selectExpr(*(f"false AS {name}" for name in rules))
        )
    counts = failure_flags.selectExpr(
        "count(*) AS judged", *(f"count_if({name}) AS {name}" for name in rules)
    )
    return counts.unpivot("judged", None, "rule_name", "failed_count").selectExpr(
        f"{literal(table.name)} AS table_name",
        "rule_name",
        "judged - failed_count AS passed_count",
        "failed_count",
    )
