"""Tests for cleaning, versioning and loading master data."""

from datetime import datetime

from supplyweave.plans import master_load
from supplyweave.plans.tables import TableResolver
from supplyweave.sources.landing import Landing
from tests.support.landing import VALID_ROWS
from tests.support.results import index_by_key, rows


def test_cleaning_trims_only_spaces_and_lowercases_only_codes(spark, landing):
    landing.land(
        "supplier_master",
        {
            "supplier_id": " a ",
            "supplier_name": "\tName ",
            "supplier_type": " WHOLESALER",
            "created_at": "yesterday",
        },
        {
            "supplier_id": "A",
            "supplier_name": "  ",
            "created_at": " 2025-06-01T02:00:00+02:00 ",
        },
    )
    suppliers_df = TableResolver.landed(spark, landing.path)["silver_suppliers"]
    assert index_by_key(
        suppliers_df, "supplier_id", "supplier_name", "supplier_type", "created_at"
    ) == {
        "a": ("\tName", "wholesaler", None),
        "A": ("", "manufacturer", datetime(2025, 6, 1)),
    }


def test_deduplication_keeps_latest_valid_version_and_breaks_ties_by_greatest_values(
    spark, landing
):
    landing.land(
        "product_master",
        {"product_id": "newer", "brand": "old"},
        {
            "product_id": "newer",
            "brand": "new",
            "updated_at": "2026-01-01T00:30:00-01:00",
        },
        {"product_id": "newer", "brand": "undated", "updated_at": None},
        {"product_id": "broken", "brand": "sound"},
        {
            "product_id": "broken",
            "brand": "unsound",
            "unit_cost": float("nan"),
            "updated_at": "2026-02-01T00:00:00Z",
        },
        {"product_id": "tied", "brand": None},
        {"product_id": "tied", "brand": "Ärlig"},
        {"product_id": "tied", "brand": "zest", "unit_price": 99.0},
    )
    products_df = TableResolver.landed(spark, landing.path)["silver_products"]
    assert index_by_key(products_df, "product_id", "brand") == {
        "newer": "new",
        "broken": "sound",
        "tied": "Ärlig",
    }


def test_derived_columns_at_boundary_values(spark, landing):
    cases = {
        ("supplier", "reliability_score", "supplier_risk_band"): {
            0.0: "high",
            0.79: "high",
            0.8: "medium",
            0.9: "low",
        },
        ("warehouse", "current_utilization_pct", "utilization_band"): {
            0.59: "low",
            0.6: "medium",
            0.85: "high",
        },
        ("store", "size_sq_m", "store_size_band"): {
            2999: "small",
            3000: "medium",
            9999: "medium",
            10000: "large",
        },
        ("customer", "loyalty_tier", "loyalty_rank"): {
            "bronze": 1,
            "silver": 2,
            "platinum": 4,
            "tin": 0,
            None: 0,
        },
        ("product", "unit_price", "gross_margin_pct"): {0.0: 0.0, 3.0: -1.0, 12.0: 0.5},
    }
    for (entity, source_column, derived_column), expected in cases.items():
        landing.land(
            f"{entity}_master",
            *({f"{entity}_id": str(value), source_column: value} for value in expected),
        )
        assert (
            index_by_key(
                TableResolver.landed(spark, landing.path)[f"silver_{entity}s"],
                source_column,
                derived_column,
            )
            == expected
        )


def test_load_reconciles_row_counts_keeps_lineage_and_is_idempotent(
    spark, landing, lake
):
    landing.land(
        "store_master",
        {},
        {},
        {"store_id": "S2"},
        {"store_id": "S3", "size_sq_m": 2**31},
    )
    for _ in range(2):
        summary_df = master_load.load_masters(lake, Landing(spark, landing.path))
    counts = index_by_key(
        summary_df,
        "dataset_name",
        "landed_count",
        "rejected_count",
        "superseded_count",
        "silver_count",
    )
    assert counts["stores"] == (4, 1, 1, 2)
    assert counts["products"] == (0, 0, 0, 0)
    assert rows(
        lake.read("bronze/stores_raw").filter("store_id = 'S3'"),
        "size_sq_m",
        "_dataset_name",
    ) == [(2**31, "stores")]
    silver_df = lake.read("silver/silver_stores")
    assert set(
        rows(
            silver_df,
            "_source_file_name",
            "_silver_processed_at >= _ingestion_timestamp",
        )
    ) == {("part-1.parquet", True)}


def test_quarantine_preserves_every_invalid_row_unmodified(spark, landing, lake):
    invalid_row = {
        "warehouse_id": " W2 ",
        "warehouse_name": None,
        "capacity_units": 0,
        "updated_at": "soon",
    }
    landing.land("warehouse_master", {}, invalid_row, invalid_row)
    rejected_df = master_load.quarantine_rejected_records(
        lake, Landing(spark, landing.path)
    )
    assert (
        rows(rejected_df)
        == [("warehouses", "W2", "soon", "capacity_units,warehouse_name")] * 2
    )
    raw_row = VALID_ROWS["warehouse_master"] | invalid_row
    assert (
        rows(lake.read("quarantine/warehouses"), *raw_row)
        == [tuple(raw_row.values())] * 2
    )
