"""Add lineage to the five master datasets, then clean, validate and deduplicate them to the latest record versions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from supplyweave.functions.instants import parse_timestamp, utc_midnight
from supplyweave.functions.sql import (
    all_true,
    band,
    failed_conditions,
    case_when,
    literal,
    not_null,
)
from supplyweave.operators.relational import aggregate_by

MASTER_SOURCE_SYSTEM = "synthetic_master_data"
FILE_METADATA_COLUMNS = (
    "file_path",
    "file_name",
    "file_size",
    "file_modification_time",
)
SILVER_LINEAGE_COLUMNS = (
    "_source_file_path",
    "_source_file_name",
    "_ingestion_timestamp",
)

# Cleaning expression for each kind of raw column. Unparseable values become null.
_CLEANERS = {
    "text": lambda column: f"trim({column})",
    "code": lambda column: f"lower(trim({column}))",
    "integer": lambda column: f"try_cast({column} AS INT)",
    "number": lambda column: f"nanvl(try_cast({column} AS DOUBLE), NULL)",
    "flag": lambda column: f"try_cast({column} AS BOOLEAN)",
    "date": lambda column: f"try_cast({column} AS DATE)",
    "instant": lambda column: parse_timestamp(f"trim({column})"),
}
_VERSION_TIMESTAMP_COLUMNS = {"created_at": "instant", "updated_at": "instant"}


@dataclass(frozen=True)
class MasterSpec:
    """Specification of a master dataset: column kinds, per-column validation conditions and derived columns."""

    entity: str
    columns: Mapping[str, str]
    checks: Mapping[str, str]
    derived: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def dataset(self) -> str:
        return f"{self.entity}s"

    @property
    def landed_table(self) -> str:
        return f"{self.entity}_master"

    @property
    def bronze_table(self) -> str:
        return f"{self.dataset}_raw"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.dataset}"


def _unit_interval_check(column: str) -> dict[str, str]:
    return {column: f"{column} >= 0 AND {column} <= 1"}


SUPPLIERS = MasterSpec(
    entity="supplier",
    columns={
        "supplier_id": "text",
        "supplier_name": "text",
        "country": "text",
        "region": "text",
        "supplier_type": "code",
        "lead_time_days": "integer",
        "reliability_score": "number",
        "quality_score": "number",
        "contract_start_date": "date",
        "contract_end_date": "date",
        "preferred_supplier_flag": "flag",
        **_VERSION_TIMESTAMP_COLUMNS,
    },
    checks=not_null("supplier_id", "supplier_name")
    | {"lead_time_days": "lead_time_days >= 0"}
    | _unit_interval_check("reliability_score")
    | _unit_interval_check("quality_score"),
    derived=(
        band(
            "supplier_risk_band",
            "reliability_score",
            0.90,
            0.80,
            labels=("low", "medium", "high"),
        ),
    ),
)

PRODUCTS = MasterSpec(
    entity="product",
    columns={
        "product_id": "text",
        "product_name": "text",
        "category": "text",
        "sub_category": "text",
        "brand": "text",
        "unit_price": "number",
        "unit_cost": "number",
        "supplier_id": "text",
        "weight_kg": "number",
        "volume_m3": "number",
        "active_flag": "flag",
        **_VERSION_TIMESTAMP_COLUMNS,
    },
    checks=not_null("product_id", "product_name", "supplier_id")
    | {"unit_price": "unit_price >= 0", "unit_cost": "unit_cost >= 0"},
    derived=(
        "unit_price - unit_cost AS gross_margin",
        "IF(unit_price > 0, (unit_price - unit_cost) / unit_price, 0D) AS gross_margin_pct",
    ),
)

WAREHOUSES = MasterSpec(
    entity="warehouse",
    columns={
        "warehouse_id": "text",
        "warehouse_name": "text",
        "country": "text",
        "city": "text",
        "region": "text",
        "capacity_units": "integer",
        "current_utilization_pct": "number",
        **_VERSION_TIMESTAMP_COLUMNS,
    },
    checks=not_null("warehouse_id", "warehouse_name")
    | {"capacity_units": "capacity_units > 0"}
    | _unit_interval_check("current_utilization_pct"),
    derived=(band("utilization_band", "current_utilization_pct", 0.85, 0.60),),
)

STORES = MasterSpec(
    entity="store",
    columns={
        "store_id": "text",
        "store_name": "text",
        "country": "text",
        "city": "text",
        "region": "text",
        "store_type": "code",
        "size_sq_m": "integer",
        "warehouse_id": "text",
        **_VERSION_TIMESTAMP_COLUMNS,
    },
    checks=not_null("store_id", "store_name", "warehouse_id")
    | {"size_sq_m": "size_sq_m > 0"},
    derived=(
        band(
            "store_size_band",
            "size_sq_m",
            10_000,
            3_000,
            labels=("large", "medium", "small"),
        ),
    ),
)

# Loyalty tiers, ordered from lowest to highest.
_LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")

CUSTOMERS = MasterSpec(
    entity="customer",
    columns={
        "customer_id": "text",
        "customer_name": "text",
        "country": "text",
        "city": "text",
        "customer_segment": "code",
        "loyalty_tier": "code",
        "signup_date": "date",
        **_VERSION_TIMESTAMP_COLUMNS,
    },
    checks=not_null("customer_id", "customer_name", "signup_date"),
    derived=(
        case_when(
            "loyalty_rank",
            *(
                (f"loyalty_tier = '{tier}'", rank)
                for rank, tier in enumerate(_LOYALTY_TIERS, start=1)
            ),
            otherwise=0,
        ),
    ),
)

MASTERS = (SUPPLIERS, PRODUCTS, WAREHOUSES, STORES, CUSTOMERS)
MASTERS_BY_ENTITY = {master.entity: master for master in MASTERS}


def updated_before(day: date) -> str:
    """Build a predicate that is true for raw records updated before ``day`` and false (never null) otherwise."""
    return all_true([f"{_CLEANERS['instant']('updated_at')} < {utc_midnight(day)}"])


def with_lineage(
    raw_df: DataFrame, master: MasterSpec, source_system: str = MASTER_SOURCE_SYSTEM
) -> DataFrame:
    """Add source file and ingestion metadata columns to a DataFrame read directly from files."""
    return raw_df.selectExpr(
        "*",
        *(
            f"_metadata.{column} AS _source_{column}"
            for column in FILE_METADATA_COLUMNS
        ),
        f"{literal(source_system)} AS _source_system",
        "current_timestamp() AS _ingestion_timestamp",
        f"{literal(master.dataset)} AS _dataset_name",
    )


def clean(rows: DataFrame, master: MasterSpec, *extra_columns: str) -> DataFrame:
    """Trim and cast the master's columns. ``extra_columns`` are evaluated against the raw input."""
    clean_exprs = (
        f"{_CLEANERS[kind](column)} AS {column}"
        for column, kind in master.columns.items()
    )
    return rows.selectExpr(*clean_exprs, *extra_columns)


def current_records(rows: DataFrame, master: MasterSpec) -> DataFrame:
    """Return the latest valid version of each record, keeping any silver lineage columns in the input.

    Validation runs before deduplication, so an invalid newer version does not replace a valid older one. Ties on
    ``updated_at`` are broken by the remaining columns, which makes the result independent of row order.
    """
    lineage_columns = [
        column for column in SILVER_LINEAGE_COLUMNS if column in rows.columns
    ]
    value_columns = [column for column in master.columns if column != master.key]
    order_columns = [
        "updated_at",
        *(column for column in value_columns if column != "updated_at"),
        *lineage_columns,
    ]
    valid_df = clean(rows, master, *lineage_columns).filter(
        all_true(master.checks.values())
    )
    latest_df = aggregate_by(
        valid_df, [master.key], f"max(struct({', '.join(order_columns)})) AS version"
    )
    return latest_df.selectExpr(master.key, "version.*").selectExpr(
        master.key, *value_columns, *master.derived, *lineage_columns
    )


def get_rejected_records(rows: DataFrame, master: MasterSpec) -> DataFrame:
    """Return the raw rows that fail validation, with their cleaned ID and the names of the failing columns."""
    cleaned_df = clean(rows, master, "struct(*) AS landed")
    return cleaned_df.filter(f"NOT {all_true(master.checks.values())}").selectExpr(
        "landed.*",
        f"{literal(master.dataset)} AS dataset_name",
        f"{master.key} AS record_id",
        f"{failed_conditions(master.checks)} AS failed_columns",
    )


def summarise_bronze_load(
    bronze_df: DataFrame, master: MasterSpec, source_system: str = MASTER_SOURCE_SYSTEM
) -> DataFrame:
    """Return one row with a bronze table's row count and the number of rows with complete file lineage."""
    return bronze_df.selectExpr(
        f"{literal(master.dataset)} AS dataset_name",
        f"{literal(master.bronze_table)} AS bronze_table",
        f"{literal(source_system)} AS source_system",
        "count(*) AS record_count",
        f"count({', '.join(f'_source_{column}' for column in FILE_METADATA_COLUMNS)}) AS lineage_count",
    )


def summarise_silver_load(
    bronze_df: DataFrame, silver_df: DataFrame, master: MasterSpec
) -> DataFrame:
    """Return one row that breaks the bronze row count down into rejected, superseded and current records."""
    bronze_flags_df = clean(bronze_df, master).selectExpr(
        f"{all_true(master.checks.values())} AS valid"
    )
    silver_flags_df = silver_df.selectExpr("CAST(NULL AS BOOLEAN) AS valid")
    return bronze_flags_df.union(silver_flags_df).selectExpr(
        f"{literal(master.dataset)} AS dataset_name",
        "count(valid) AS landed_count",
        "count_if(NOT valid) AS rejected_count",
        "count_if(valid) - count_if(valid IS NULL) AS superseded_count",
        "count_if(valid IS NULL) AS silver_count",
    )
