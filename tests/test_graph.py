"""Tests for building, storing, synchronising and exporting the supply graph."""

import csv
from pathlib import Path

import pytest

from supplyweave.operators.graph.export import select_properties
from supplyweave.operators.graph.validation import check_graph
from supplyweave.operators.relational import create_literal_df
from supplyweave.plans import graph
from supplyweave.plans.quality import RESULTS_TABLE, QualityGateError
from supplyweave.plans.reports import publish_report
from supplyweave.plans.tables import TableResolver
from supplyweave.plans.update import run_update
from supplyweave.queries import graph as queries
from supplyweave.sources.feeds import FEEDS, INVENTORY_FEED, ORDER_FEED, SHIPMENT_FEED
from supplyweave.sources.landing import Landing
from tests.support.landing import item, movement, order, shipment
from tests.support.results import (
    assert_rows_equal,
    index_by_key,
    run_plain_sql,
    collect_records,
    rows,
)

OLD_VERSION_FILTER = (
    "(TRY_CAST(updated_at AS TIMESTAMPTZ) < TIMESTAMPTZ '2026-04-01 00:00:00+00')"
)
OLD_MESSAGE_FILTERS = {
    feed.name: "msg_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'" for feed in FEEDS
}


def test_shipment_edges_use_latest_event_and_drop_dangling_edges(spark, landing):
    landing.land_sound_masters()
    landing.send(
        SHIPMENT_FEED,
        shipment("b", shipment_id="SH", delay_days=2, source_id="nowhere"),
        shipment("a", shipment_id="SH", delay_days=1),
        shipment("c", shipment_id="SH", delay_days=3, event_timestamp=None),
    )
    edges_df = queries.graph_edges_shipments(spark, landing.path)
    assert index_by_key(
        edges_df, "edge_type", "target_id", "delay_days", "quantity", "carrier"
    ) == {
        "MOVES": ("P1", 2, 10, None),
        "TO_STORE": ("S1", 2, None, "UPS"),
    }


def test_stocks_edge_uses_lowest_stock_and_worst_band_of_tied_positions(spark, landing):
    landing.land_sound_masters()
    landing.send(
        INVENTORY_FEED,
        movement("least", 25),
        movement("worst", 30, safety_stock=40),
        movement("empty", 0, location_type="warehouse", location_id="W1"),
        movement("wrong type", location_type="warehouse"),
    )
    stocks_df = TableResolver.landed(spark, landing.path)["STOCKS"]
    assert index_by_key(
        stocks_df,
        "location_id",
        "stock_on_hand_after",
        "inventory_status",
        "replenishment_priority",
    ) == {
        "S1": (25, "healthy", "urgent"),
        "W1": (0, "critical", None),
    }


def test_master_changes_soft_delete_stale_edges_and_hide_them_from_readers(
    spark, landing, lake
):
    landing.land_sound_masters()
    landing.send(ORDER_FEED, order("E1"))
    landing.send(INVENTORY_FEED, movement("E1", stock=3))
    landing.send(SHIPMENT_FEED, shipment("E1"))
    old_counts = index_by_key(
        queries.graph_load(spark, landing.path, lake.root),
        "element_name",
        "element_count",
    )
    special_chars_name = '\t"Second", Inc.\nBranch\\'
    landing.land(
        "supplier_master", {"supplier_id": "SUP2", "supplier_name": special_chars_name}
    )
    landing.land(
        "product_master", {"supplier_id": "SUP2", "updated_at": "2026-02-01T00:00:00Z"}
    )
    landing.land("warehouse_master", {"warehouse_id": "W2"})
    landing.land(
        "store_master", {"warehouse_id": "W2", "updated_at": "2026-02-01T00:00:00Z"}
    )
    new_counts = index_by_key(
        queries.graph_load(spark, landing.path, lake.root),
        "element_name",
        "element_count",
    )
    count_deltas = {
        name: new_counts[name] - old_counts[name]
        for name in new_counts
        if new_counts[name] != old_counts[name]
    }
    assert count_deltas == {
        "Supplier": 1,
        "Warehouse": 1,
        "SUPPLIES": 1,
        "SERVES": 1,
        "RiskSignal": 2,
        "HAS_HEALTH_STATUS": 2,
    }
    assert index_by_key(
        lake.read("graph/edges/SERVES/changes=2"), "warehouse_id", "is_deleted"
    ) == {"W1": True, "W2": False}
    assert [
        graph.get_element_table(lake, name).latest_version()
        for name in ("Customer", "MOVES")
    ] == [1, 1]

    def run_report(name, *columns):
        return rows(publish_report(lake, Landing(spark, landing.path), name), *columns)

    assert rows(
        queries.graph_edges_supplies(spark, landing.path, lake.root), "supplier_id"
    ) == [("SUP2",)]
    assert rows(
        queries.graph_edges_serves(spark, landing.path, lake.root), "warehouse_id"
    ) == [("W2",)]
    assert run_report("risk_end_to_end", "supplier_id", "warehouse_id") == [
        ("SUP2", "W2")
    ]
    assert run_report("risk_urgent_replenishment", "warehouse_id") == [("W2",)]
    assert run_report("supplier_outage_impact", "supplier_id", "revenue_at_risk") == [
        ("SUP1", 0),
        ("SUP2", 10),
    ]

    export_counts, exported_rows = (
        index_by_key(graph.export_graph(lake), "element_name", "element_count"),
        [],
    )
    for csv_path in Path(lake.path("export/graph")).glob("*/part-*.csv"):
        with csv_path.open(newline="") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    nodes = {row[":ID"]: row for row in exported_rows if ":ID" in row}
    assert (
        len(exported_rows)
        == sum(export_counts.values())
        == sum(new_counts.values()) - 2
    )
    assert nodes["supplier|SUP2"]["supplier_name:string"] == special_chars_name
    assert nodes["product|P1"]["supplier_id:string"] == "SUP2"
    assert {
        row[endpoint]
        for row in exported_rows
        if ":TYPE" in row
        for endpoint in (":START_ID", ":END_ID")
    } <= nodes.keys()


def test_order_graph_skips_edges_to_deleted_products_and_links_customers(
    spark, landing, lake
):
    landing.land_sound_masters()
    landing.land("product_master", {"product_id": "gone"})
    landing.land("customer_master", {"customer_id": "walk-in"})
    resent_fields = {
        "order_id": "O",
        "event_timestamp": "2026-01-11T00:00:00Z",
        "order_channel": "ecommerce",
    }
    landing.send(
        ORDER_FEED,
        *(order(f"W{i}", customer_id="walk-in") for i in range(200)),
        order("first", order_id="O", items=[item("A"), item("B", product_id="gone")]),
        order(
            "again",
            **resent_fields,
            items=[item("A", quantity=2), item("C", quantity=3)],
        ),
        order("stranger", customer_id="unknown"),
        order("no header", store_id=None),
    )
    run_update(lake, Landing(spark, landing.path), masters=Landing(spark, landing.path))
    lake.replace(
        "silver/silver_products",
        lake.read("silver/silver_products").filter("product_id != 'gone'"),
    )
    with pytest.raises(FileNotFoundError, match="Load the graph first"):
        graph.load_order_graph(lake)
    graph.load_graph(lake)
    counts = index_by_key(graph.load_order_graph(lake), "element_name", "element_count")
    assert counts == {
        "Order": 202,
        "PLACED": 201,
        "CONTAINS": 202,
        "DemandProfile": 2,
        "HAS_DEMAND_PROFILE": 2,
    }

    stored_graph = graph.read_graph(lake)
    assert (
        index_by_key(check_graph(spark, stored_graph), "check_name", "found_count")[
            "signals_without_entity"
        ]
        == 1
    )
    assert rows(stored_graph["CONTAINS"].filter("order_id = 'O'")) == [
        ("O", "P1", 5, 20.0)
    ]
    profiles = index_by_key(
        stored_graph["HAS_DEMAND_PROFILE"], "customer_id", "demand_profile_id"
    )
    assert profiles == {"C1": "low_value|ecommerce", "walk-in": "medium_value|store"}


def test_validation_records_results_and_fails_on_incomplete_graph(spark, lake):
    graph.get_element_table(lake, "Customer").upsert(
        create_literal_df(spark, "customer_id STRING", [("C1",), ("C1",)])
    )
    graph.get_element_table(lake, "Store").upsert(
        create_literal_df(spark, "store_id STRING", [("S1",)])
    )
    with pytest.raises(
        QualityGateError, match="(?s)- SUPPLIES.*- duplicate_node_ids.*- readiness"
    ):
        graph.validate_graph(lake)
    checks = index_by_key(
        lake.read(RESULTS_TABLE), "rule_name", "found_count", "status"
    )
    assert len(checks) == 26
    assert [
        checks[name]
        for name in ("Store", "Product", "TO_STORE", "stores_without_warehouse")
    ] == [
        (1, "PASS"),
        (0, "FAIL"),
        (0, "WARN"),
        (1, "INFO"),
    ]


def test_edge_sync_writes_only_changes_and_soft_deletes_missing_edges(spark, lake):
    def sync(*edges):
        snapshot_df = create_literal_df(
            spark, "supplier_id STRING, product_id STRING, revenue DOUBLE", edges
        )
        synced_df = graph.sync_edges(lake, "SUPPLIES", snapshot_df, {"revenue": 0.005})
        return index_by_key(synced_df, "product_id", "revenue", "change_type")

    sync(("S", "steady", 1.0), ("S", "sold", None), ("S", "gone", 3.0))
    updated_edges = (("S", "steady", 1.004), ("S", "sold", 0.0), ("S", "new", None))
    assert sync(*updated_edges) == {
        "steady": (1.0, "unchanged"),
        "sold": (0.0, "updated"),
        "gone": (3.0, "deleted"),
        "new": (None, "inserted"),
    }
    assert lake.read("graph/edges/SUPPLIES/changes=2").count() == 3
    sync(*updated_edges)
    assert graph.get_element_table(lake, "SUPPLIES").latest_version() == 2
    assert sync(*updated_edges, ("S", "gone", 4.0))["gone"] == (4.0, "inserted")


@pytest.mark.parametrize("data", ["generated_dir", "messy_dir"])
def test_node_upsert_matches_dict_merge(spark, lake, request, data):
    landing_dir = request.getfixturevalue(data)
    filters_per_load = (
        OLD_MESSAGE_FILTERS | {"customer_master": OLD_VERSION_FILTER},
        {"customer_master": f"{OLD_VERSION_FILTER} IS NOT TRUE"},
    )
    expected = {}
    for load_number, filters in enumerate(filters_per_load, start=1):
        for node in run_plain_sql("graph_nodes_customer", landing_dir, filters):
            first_load = expected.get(node["customer_id"], {}).get(
                "first_load", load_number
            )
            expected[node["customer_id"]] = node | {
                "first_load": first_load,
                "last_load": load_number,
            }
    for _ in range(2):
        assert_rows_equal(
            collect_records(queries.graph_node_upsert(spark, landing_dir, lake.root)),
            list(expected.values()),
        )


@pytest.mark.parametrize("data", ["generated_dir", "messy_dir"])
def test_edge_sync_matches_snapshot_diff(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    old_edges, new_edges = (
        {
            (edge["supplier_id"], edge["product_id"]): edge
            for edge in run_plain_sql("graph_edges_supplies", landing_dir, filters)
        }
        for filters in (
            OLD_MESSAGE_FILTERS
            | {
                "supplier_master": OLD_VERSION_FILTER,
                "product_master": OLD_VERSION_FILTER,
            },
            None,
        )
    )
    expected = []
    for key in old_edges.keys() | new_edges.keys():
        if key not in old_edges or key not in new_edges:
            change_type = "inserted" if key in new_edges else "deleted"
        else:
            revenue = new_edges[key]["total_revenue"]
            approx_edge = new_edges[key] | {
                "total_revenue": revenue and pytest.approx(revenue, abs=0.005)
            }
            change_type = "unchanged" if old_edges[key] == approx_edge else "updated"
        edge = (
            new_edges[key] if change_type in ("inserted", "updated") else old_edges[key]
        )
        expected.append(
            edge | {"change_type": change_type, "is_deleted": change_type == "deleted"}
        )
    assert_rows_equal(
        collect_records(queries.graph_edge_sync(spark, landing_dir)), expected
    )


def test_export_uses_primitive_types_and_includes_all_requested_properties(spark):
    schema = "day DATE, at TIMESTAMP, price DECIMAL(5, 2), ratio DOUBLE, old_name STRING, kept STRING, unwanted INT"
    source_df = create_literal_df(
        spark,
        schema,
        [("2026-03-01", "2026-03-01T08:05:09.12Z", 1.5, "NaN", "old", None, 1)],
    )
    properties = ["day", "at", "price", "ratio", "new_name", "kept", "absent"]
    exported_df = select_properties(
        source_df,
        properties,
        {"new_name": "old_name", "kept": "old_name", "absent": "nothing"},
    )
    assert exported_df.columns == properties
    assert rows(exported_df) == [
        ("2026-03-01", "2026-03-01T08:05:09.120000", 1.5, None, "old", None, None)
    ]
