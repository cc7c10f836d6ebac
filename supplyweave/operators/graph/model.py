"""Supply graph schema: node labels and edge types, with their keys and endpoints."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GraphElement:
    """A node label or an edge type.

    ``key`` lists the primary key columns. ``ends`` holds (node type, node id) SQL expressions:
    one pair for a node, or a source pair and a target pair for an edge.
    """

    name: str
    key: tuple[str, ...]
    ends: tuple[tuple[str, str], ...]

    @property
    def kind(self) -> str:
        """Either ``node`` or ``edge``."""
        return "node" if len(self.ends) == 1 else "edge"


@dataclass(frozen=True)
class ShipmentEdgeSpec:
    """An edge type from a shipment to the ``target`` node referenced by ``id_column``."""

    target: str
    id_column: str
    applies: str


SHIPMENT_EDGE_SPECS = {
    "MOVES": ShipmentEdgeSpec("product", "product_id", "true"),
    "FROM_SUPPLIER": ShipmentEdgeSpec(
        "supplier", "source_id", "source_type = 'supplier'"
    ),
    "FROM_WAREHOUSE": ShipmentEdgeSpec(
        "warehouse", "source_id", "source_type = 'warehouse'"
    ),
    "TO_STORE": ShipmentEdgeSpec(
        "store", "destination_id", "destination_type = 'store'"
    ),
    "TO_WAREHOUSE": ShipmentEdgeSpec(
        "warehouse", "destination_id", "destination_type = 'warehouse'"
    ),
}


def _node_ref(node_type: str, id_column: str | None = None) -> tuple[str, str]:
    return f"'{node_type}'", id_column or f"{node_type}_id"


def _build_element(
    name: str, *endpoints: tuple[str, str], type_column: str | None = None
) -> GraphElement:
    id_columns = tuple(id_column for _, id_column in endpoints)
    return GraphElement(
        name, (type_column, *id_columns) if type_column else id_columns, endpoints
    )


NODES = (
    _build_element("Supplier", _node_ref("supplier")),
    _build_element("Product", _node_ref("product")),
    _build_element("Store", _node_ref("store")),
    _build_element("Warehouse", _node_ref("warehouse")),
    _build_element("Customer", _node_ref("customer")),
    _build_element("Shipment", _node_ref("shipment")),
    _build_element("RiskSignal", _node_ref("risk_signal")),
)

EDGES = (
    _build_element("SUPPLIES", _node_ref("supplier"), _node_ref("product")),
    _build_element("SERVES", _node_ref("warehouse"), _node_ref("store")),
    _build_element(
        "STOCKS",
        ("location_type", "location_id"),
        _node_ref("product"),
        type_column="location_type",
    ),
    *(
        _build_element(name, _node_ref("shipment"), _node_ref(spec.target, "target_id"))
        for name, spec in SHIPMENT_EDGE_SPECS.items()
    ),
    _build_element(
        "HAS_HEALTH_STATUS",
        ("entity_type", "entity_id"),
        _node_ref("risk_signal"),
        type_column="entity_type",
    ),
)

# The demand subgraph has one node per order, so it is optional and loaded separately.
ORDER_NODES = (
    _build_element("Order", _node_ref("order")),
    _build_element("DemandProfile", _node_ref("demand_profile")),
)
ORDER_EDGES = (
    _build_element("PLACED", _node_ref("customer"), _node_ref("order")),
    _build_element("CONTAINS", _node_ref("order"), _node_ref("product")),
    _build_element(
        "HAS_DEMAND_PROFILE", _node_ref("customer"), _node_ref("demand_profile")
    ),
)

ELEMENTS = {
    element.name: element for element in NODES + EDGES + ORDER_NODES + ORDER_EDGES
}
