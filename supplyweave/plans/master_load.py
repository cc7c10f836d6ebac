"""Batch jobs that load master data from the landing zone into bronze, silver and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplyweave.operators import masters
from supplyweave.operators.masters import MASTERS, MasterSpec
from supplyweave.operators.relational import union_all
from supplyweave.session import map_concurrently
from supplyweave.sources.lakehouse import Lakehouse
from supplyweave.sources.landing import Landing

SILVER_AUDIT_COLUMNS = (*masters.SILVER_LINEAGE_COLUMNS, "_silver_processed_at")


def load_masters(lake: Lakehouse, landing: Landing) -> DataFrame:
    """Load landed master data into bronze, then silver, and return a row count reconciliation."""
    load_bronze(lake, landing)
    return load_silver(lake)


def load_bronze(lake: Lakehouse, landing: Landing) -> DataFrame:
    """Overwrite the five bronze tables with the landed rows plus lineage columns, and return a summary per table."""

    def load_table(master: MasterSpec) -> DataFrame:
        return masters.summarise_bronze_load(
            replace_bronze(lake, landing, master), master
        )

    return union_all(map_concurrently(lake.spark, load_table, MASTERS))


def load_silver(lake: Lakehouse) -> DataFrame:
    """Rebuild the five silver tables from the stored bronze tables and return a row count reconciliation."""

    def load_table(master: MasterSpec) -> DataFrame:
        bronze_df = lake.read(f"bronze/{master.bronze_table}")
        return masters.summarise_silver_load(
            bronze_df, replace_silver(lake, master, bronze_df), master
        )

    return union_all(map_concurrently(lake.spark, load_table, MASTERS))


def load_master(lake: Lakehouse, landing: Landing, master: MasterSpec) -> DataFrame:
    """Load one landed master dataset into bronze, then silver, and return the stored silver table."""
    return replace_silver(lake, master, replace_bronze(lake, landing, master))


def clean_landed(lake: Lakehouse, landing: Landing, master: MasterSpec) -> DataFrame:
    """Overwrite one silver table directly from its landed files and return the stored table."""
    return replace_silver(
        lake, master, masters.with_lineage(landing.read(master.landed_table), master)
    )


def replace_bronze(lake: Lakehouse, landing: Landing, master: MasterSpec) -> DataFrame:
    """Overwrite one bronze table with its landed rows plus lineage columns, and return the stored table."""
    bronze_df = masters.with_lineage(landing.read(master.landed_table), master)
    return lake.replace(f"bronze/{master.bronze_table}", bronze_df)


def replace_silver(
    lake: Lakehouse, master: MasterSpec, bronze_df: DataFrame
) -> DataFrame:
    """Overwrite one silver table with the current records from bronze and return the stored table."""
    silver_df = masters.current_records(bronze_df, master).selectExpr(
        "*", "current_timestamp() AS _silver_processed_at"
    )
    return lake.replace(f"silver/{master.silver_table}", silver_df)


def quarantine_rejected_records(lake: Lakehouse, landing: Landing) -> DataFrame:
    """Overwrite each dataset's quarantine table with the landed rows that fail validation, and list all rejections."""

    def quarantine_dataset(master: MasterSpec) -> DataFrame:
        rejected_df = masters.get_rejected_records(
            landing.read(master.landed_table), master
        )
        stored_df = lake.replace(f"quarantine/{master.dataset}", rejected_df)
        return stored_df.selectExpr(
            "dataset_name", "record_id", "updated_at", "failed_columns"
        )

    return union_all(map_concurrently(lake.spark, quarantine_dataset, MASTERS))
