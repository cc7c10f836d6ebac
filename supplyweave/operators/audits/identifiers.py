"""Referential integrity checks for unknown master data ids, invalid shipment flows and supplier mismatches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from supplyweave.functions.sql import literal, is_in
from supplyweave.operators.messages import FEED_POSITION_ALIASES, parse_events
from supplyweave.operators.relational import join_dimension, union_all
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
    SHIPMENT_FLOWS,
    Feed,
)


def _reference_check(
    violation: str, entity: str, id_expr: str, supplier: str = "NULL"
) -> str:
    """Build a SQL struct for a reference to validate: an ``entity`` id and, optionally, its reported ``supplier``."""
    return f"struct('{violation}' AS violation, {entity} AS entity, {id_expr} AS id, string({supplier}) AS claimed_supplier)"


def _entity_id_check(entity: str, supplier: str = "NULL", within: str = "") -> str:
    return _reference_check(
        f"unknown_{entity}_id", literal(entity), f"{within}{entity}_id", supplier
    )


def _typed_id_check(feed: Feed, role: str) -> str:
    type_is_allowed = is_in(f"{role}_type", feed.field(f"{role}_type").allowed)
    return _reference_check(
        f"unknown_{role}_id", f"{role}_type", f"IF({type_is_allowed}, {role}_id, NULL)"
    )


def _invalid_flow_check() -> str:
    """Encode an invalid shipment flow as a reference that never matches master data."""
    mismatch_conditions = (
        f"(shipment_type = '{flow}' AND (source_type = '{source}' AND destination_type = '{target}') IS NOT TRUE)"
        for flow, (source, target) in SHIPMENT_FLOWS.items()
    )
    return _reference_check(
        "wrong_flow",
        "'route'",
        f"IF({' OR '.join(mismatch_conditions)}, shipment_type, NULL)",
    )


# Maps each feed to the fields to parse and a SQL array of the references to validate.
_REFERENCE_CHECKS = {
    ORDER_FEED: (
        ("customer_id", "store_id", "items"),
        f"concat(array({_entity_id_check('customer')}, {_entity_id_check('store')}), "
        f"transform(coalesce(items, array()), item -> {_entity_id_check('product', within='item.')}))",
    ),
    INVENTORY_FEED: (
        ("product_id", "location_type", "location_id"),
        f"array({_entity_id_check('product')}, {_typed_id_check(INVENTORY_FEED, 'location')})",
    ),
    SHIPMENT_FEED: (
        (
            "product_id",
            "shipment_type",
            "source_type",
            "source_id",
            "destination_type",
            "destination_id",
        ),
        f"array({_entity_id_check('product')}, {_typed_id_check(SHIPMENT_FEED, 'source')}, "
        f"{_typed_id_check(SHIPMENT_FEED, 'destination')}, {_invalid_flow_check()})",
    ),
    PERFORMANCE_FEED: (
        ("supplier_id", "product_id"),
        f"array({_entity_id_check('supplier')}, {_entity_id_check('product', supplier='supplier_id')})",
    ),
}


def identifier_violations(
    bronze_by_feed: Mapping[Feed, DataFrame], master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per distinct message, violation and offending value.

    ``master_tables`` maps each entity to its cleaned records. Each feed is parsed once, and the ids from
    all feeds are checked against all master tables in a single join.
    """
    references = union_all(
        parse_events(messages, feed, only=_REFERENCE_CHECKS[feed][0]).selectExpr(
            f"{literal(feed.name)} AS feed",
            *FEED_POSITION_ALIASES,
            f"inline({_REFERENCE_CHECKS[feed][1]})",
        )
        for feed, messages in bronze_by_feed.items()
    )
    master_records = union_all(
        df.selectExpr(
            f"{literal(entity)} AS entity",
            f"{entity}_id AS id",
            "true AS known",
            f"{'supplier_id' if entity == 'product' else 'string(NULL)'} AS true_supplier",
        )
        for entity, df in master_tables.items()
    )
    joined = join_dimension(
        references.filter("id IS NOT NULL"), master_records, ["entity", "id"]
    )
    violations = joined.filter("known IS NULL OR claimed_supplier != true_supplier")
    return violations.selectExpr(
        "feed",
        "msg_partition",
        "msg_offset",
        "IF(known, 'supplier_mismatch', violation) AS violation",
        "IF(known, claimed_supplier, id) AS bad_value",
    ).distinct()
