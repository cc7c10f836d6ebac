"""Generate plain-language explanations for at-risk entities, with all figures sourced from the graph."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from supplyweave.functions.sql import decision_table
from supplyweave.operators.gold.shipments import HIGH_IMPACT
from supplyweave.operators.graph.edges import get_store_stock_edges
from supplyweave.operators.relational import join_dimension, aggregate_by, union_all

# Maps each main risk reason to (cause, recommended action).
_RISK_REASON_TEXTS = {
    "stockout_risk": (
        "it is about to run out",
        "Replenish the critical locations now.",
    ),
    "shipment_delay": (
        "shipments of it are severely late",
        "Expedite or reroute the late shipments.",
    ),
    "reorder_risk": ("its stock is running low", "Plan its replenishment."),
    "poor_on_time_delivery": (
        "it often delivers late",
        "Agree a delivery plan and line up a second source.",
    ),
    "high_defect_rate": (
        "too many of its goods are defective",
        "Inspect its deliveries and ask for a fix.",
    ),
    "high_average_delay": (
        "its deliveries run late by many days",
        "Allow longer lead times for its products.",
    ),
    "low_supplier_reliability": (
        "its reliability rating is low",
        "Line up a second source.",
    ),
    "low_quality_score": ("its quality rating is low", "Audit its quality."),
    "urgent_replenishment_required": (
        "it is about to run out of stock",
        "Replenish the critical products now.",
    ),
    "inbound_shipment_delay": (
        "shipments to it are severely late",
        "Track the inbound shipments.",
    ),
    "planned_replenishment_required": (
        "its stock is running low",
        "Schedule its replenishment.",
    ),
    "warehouse_capacity_pressure": (
        "it is nearly full while its stores need urgent replenishment",
        "Rebalance, or serve these stores from another warehouse.",
    ),
    "served_store_urgent_replenishment": (
        "its stores need urgent replenishment",
        "Ship to these stores first.",
    ),
    "served_store_planned_replenishment": (
        "its stores' stock is running low",
        "Schedule their replenishment.",
    ),
}
_COMBINED_RISK_TEXT = (
    "several measures add up, though none breaks its own limit",
    "Keep watching its scorecards.",
)

# Maps each evidence subject to (sentence opening, counted noun, label for the most severe item), in output order.
_SENTENCE_TEMPLATES = {
    "supplier": ("It comes from", "supplier", "one"),
    "products": ("It supplies", "product", "the top earner"),
    "warehouse": ("It is served by", "warehouse", "one"),
    "urgent_stores": ("It has to send stock urgently to", "store", "the neediest"),
    "planned_stores": ("It has to plan replenishment for", "store", "the neediest"),
    "critical_locations": (
        "It is at or below safety stock at",
        "location",
        "the shortest",
    ),
    "reorder_locations": (
        "It has reached its reorder point at",
        "location",
        "the shortest",
    ),
    "critical_products": (
        "It is at or below safety stock for",
        "product",
        "the shortest",
    ),
    "reorder_products": (
        "It has reached the reorder point for",
        "product",
        "the shortest",
    ),
    "critical_goods": (
        "Its goods are at or below safety stock for",
        "stock position",
        "the shortest",
    ),
    "late_goods": ("It is severely delayed in", "shipment", "the furthest behind"),
    "late_outbound": (
        "It has a severe outbound delay in",
        "shipment",
        "the furthest behind",
    ),
    "late_inbound": (
        "It has a severe inbound delay in",
        "shipment",
        "the furthest behind",
    ),
}

_ENTITY_KEY = ["entity_type", "entity_id"]
_CITED_NODE_KEY = ["cited_type", "cited_id"]

# (type, id) SQL expressions for the nodes that an edge can reference.
_SUPPLIER = ("'supplier'", "supplier_id")
_PRODUCT = ("'product'", "product_id")
_STORE = ("'store'", "store_id")
_WAREHOUSE = ("'warehouse'", "warehouse_id")
_SHIPMENT = ("'shipment'", "shipment_id")
_LOCATION = ("location_type", "location_id")


class _EvidenceSpec(NamedTuple):
    """SQL expressions that extract evidence ``about`` an entity from an edge. Rows with a null subject are dropped."""

    about: tuple[str, str]
    subject: str
    cited: tuple[str, str]
    detail: str = "NULL"


def explain_risks(
    health: DataFrame,
    supplies: DataFrame,
    serves: DataFrame,
    stocks: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Build one paragraph per high- or medium-risk entity: a risk summary, edge evidence and a recommended action.

    Each sentence counts the edges for one subject and cites only the most severe, which keeps the text short for
    high-degree entities. ``cited_nodes`` lists the cited nodes as ``type|id`` for follow-up lookups by an assistant.
    """
    paragraphs = aggregate_by(
        _build_sentences(_build_evidence(supplies, serves, stocks, shipments), health),
        _ENTITY_KEY,
        "sort_array(collect_list(struct(place, sentence, concat(cited_type, '|', cited_id) AS node))) AS facts",
    )
    at_risk = health.filter("risk_band IN ('high', 'medium')").selectExpr(
        "*",
        *decision_table(
            ("cause", "recommended_action"),
            *(
                (f"main_risk_reason = '{reason}'", *texts)
                for reason, texts in _RISK_REASON_TEXTS.items()
            ),
            otherwise=_COMBINED_RISK_TEXT,
        ),
    )
    summary_expr = (
        "format_string('%s is at %s risk, with a health score of %d out of 100, because %s.', "
        f"{_display_name_expr('initcap(entity_type)', 'entity_id', 'entity_name')}, risk_band, health_score, cause)"
    )
    return at_risk.join(paragraphs, _ENTITY_KEY, "left").selectExpr(
        *_ENTITY_KEY,
        "entity_name",
        "health_score",
        "risk_band",
        "main_risk_reason",
        f"concat_ws(' ', {summary_expr}, facts.sentence, recommended_action) AS explanation",
        "recommended_action",
        "concat_ws(',', array_distinct(facts.node)) AS cited_nodes",
    )


def _build_sentences(evidence: DataFrame, health: DataFrame) -> DataFrame:
    """Build one sentence per entity and subject, along with its position in the paragraph."""
    subject_stats = aggregate_by(
        evidence,
        [*_ENTITY_KEY, "subject"],
        "count(*) AS edge_count",
        "max(struct(gravity, cited_type, cited_id, detail)) AS worst",
    )
    rules = (
        (f"subject = '{subject}'", index, *parts)
        for index, (subject, parts) in enumerate(_SENTENCE_TEMPLATES.items())
    )
    with_templates = subject_stats.selectExpr(
        "*",
        "worst.*",
        *decision_table(
            ("place", "opening", "noun", "superlative"), *rules, otherwise=[None] * 4
        ),
    )
    node_lookup = health.selectExpr(*_ENTITY_KEY, "entity_name", "risk_band").toDF(
        *_CITED_NODE_KEY, "cited_name", "cited_band"
    )
    count_expr = "IF(edge_count = 1, '', format_string('%,d %ss; %s is ', edge_count, noun, superlative))"
    citation_expr = _display_name_expr(*_CITED_NODE_KEY, "cited_name")
    detail_expr = "coalesce(detail, concat('which is at ', cited_band, ' risk'), 'whose health is unknown')"
    return join_dimension(with_templates, node_lookup, _CITED_NODE_KEY).selectExpr(
        "*",
        f"format_string('%s %s%s, %s.', opening, {count_expr}, {citation_expr}, {detail_expr}) AS sentence",
    )


def _display_name_expr(node_type: str, node_id: str, name: str) -> str:
    """Return a SQL expression that formats a node's type and id, followed by its name if not null or empty."""
    return f"concat({node_type}, ' ', {node_id}, IF({name} != '', concat(' (', {name}, ')'), ''))"


def _build_evidence(
    supplies: DataFrame, serves: DataFrame, stocks: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Build one evidence row per relevant edge and entity, with its subject, severity, cited node and detail text."""
    revenue_expr = "coalesce(total_revenue, 0)"
    sourcing = _explode_evidence(
        supplies,
        revenue_expr,
        _EvidenceSpec(_PRODUCT, "'supplier'", _SUPPLIER),
        _EvidenceSpec(
            _SUPPLIER,
            "'products'",
            _PRODUCT,
            f"concat('with a revenue of ', format_number({revenue_expr}, 2))",
        ),
    )
    stock_expr = "format_string('with %d in stock against a reorder point of %d', stock_on_hand_after, reorder_point)"
    location_stock_expr = (
        f"concat_ws(' ', {stock_expr}, 'at', location_type, location_id)"
    )
    low_stock = _explode_evidence(
        join_dimension(
            stocks.filter("inventory_status != 'healthy'"), supplies, "product_id"
        ),
        "reorder_point - stock_on_hand_after",
        _EvidenceSpec(
            _PRODUCT, "concat(inventory_status, '_locations')", _LOCATION, stock_expr
        ),
        _EvidenceSpec(
            _LOCATION, "concat(inventory_status, '_products')", _PRODUCT, stock_expr
        ),
        _EvidenceSpec(
            _SUPPLIER,
            "IF(inventory_status = 'critical', 'critical_goods', NULL)",
            _PRODUCT,
            location_stock_expr,
        ),
    )
    delay_expr = "format_string('%d days late with %,d units of product %s', delay_days, quantity, product_id)"
    delays = _explode_evidence(
        shipments.filter(HIGH_IMPACT),
        "delay_days",
        _EvidenceSpec(_PRODUCT, "'late_goods'", _SHIPMENT, delay_expr),
        _EvidenceSpec(
            ("source_type", "source_id"), "'late_outbound'", _SHIPMENT, delay_expr
        ),
        _EvidenceSpec(
            ("destination_type", "destination_id"),
            "'late_inbound'",
            _SHIPMENT,
            delay_expr,
        ),
    )
    replenishment_counts = aggregate_by(
        get_store_stock_edges(stocks).filter(
            "replenishment_priority IN ('urgent', 'planned')"
        ),
        ["store_id", "replenishment_priority"],
        "count(*) AS products",
    )
    affected_products_expr = (
        "format_string('with %,d of its products affected', products)"
    )
    replenishment = _explode_evidence(
        replenishment_counts.join(serves, "store_id"),
        "products",
        _EvidenceSpec(
            _WAREHOUSE,
            "concat(replenishment_priority, '_stores')",
            _STORE,
            affected_products_expr,
        ),
    )
    service = _explode_evidence(
        serves, "0", _EvidenceSpec(_STORE, "'warehouse'", _WAREHOUSE)
    )
    return union_all([sourcing, low_stock, delays, replenishment, service]).dropna(
        subset=["entity_id", "subject"]
    )


def _explode_evidence(
    edges: DataFrame, severity_expr: str, *specs: _EvidenceSpec
) -> DataFrame:
    """Explode each edge into one row per evidence spec."""
    columns = (*_ENTITY_KEY, "subject", *_CITED_NODE_KEY, "detail")
    structs = []
    for entity, subject, cited_node, detail in specs:
        values = (*entity, subject, *cited_node, f"string({detail})")
        structs.append(
            "struct("
            + ", ".join(f"{value} AS {name}" for value, name in zip(values, columns))
            + ")"
        )
    return edges.selectExpr(
        f"double({severity_expr}) AS gravity", f"inline(array({', '.join(structs)}))"
    )
