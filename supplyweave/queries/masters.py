"""Load, clean and quarantine master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyweave.operators import masters
from supplyweave.plans import master_load
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing


def master_bronze_load(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the five master data files into bronze with file lineage, and return row counts per table."""
    return master_load.load_bronze(
        Lakehouse(spark, lake_dir), Landing(spark, landing_dir)
    )


def master_silver_load(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load master data through bronze to silver, and return rejected, superseded and current row counts per table."""
    return master_load.load_masters(
        Lakehouse(spark, lake_dir), Landing(spark, landing_dir)
    )


def master_quarantine(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine master records that fail validation, listing the invalid columns so data owners can fix them."""
    return master_load.quarantine_rejected_records(
        Lakehouse(spark, lake_dir), Landing(spark, landing_dir)
    )


def silver_suppliers(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each supplier, with a risk band derived from its reliability rating."""
    return _load_silver_table(spark, landing_dir, lake_dir, masters.SUPPLIERS)


def silver_products(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each product, with its gross margin."""
    return _load_silver_table(spark, landing_dir, lake_dir, masters.PRODUCTS)


def silver_warehouses(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each warehouse, with its utilisation band."""
    return _load_silver_table(spark, landing_dir, lake_dir, masters.WAREHOUSES)


def silver_stores(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each store, with its size band."""
    return _load_silver_table(spark, landing_dir, lake_dir, masters.STORES)


def silver_customers(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the latest valid record for each customer, with their loyalty tier rank."""
    return _load_silver_table(spark, landing_dir, lake_dir, masters.CUSTOMERS)


def _load_silver_table(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None,
    master: masters.MasterSpec,
) -> DataFrame:
    silver_df = master_load.clean_landed(
        Lakehouse(spark, lake_dir), Landing(spark, landing_dir), master
    )
    return silver_df.drop(*master_load.SILVER_AUDIT_COLUMNS)
