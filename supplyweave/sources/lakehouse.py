"""Parquet table storage under a common root directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from supplyweave.sources.files import FileSystemClient

# Event data is mostly hexadecimal IDs and hashes. Zstandard halves their size; Snappy cannot compress them.
TABLE_CODEC = "zstd"


class Lakehouse:
    """Manages Parquet tables named ``<layer>/<table>``, each stored at that path under ``root``.

    If ``root`` is omitted, tables go to a temporary directory under the cluster's checkpoint directory and are
    deleted on application exit. Streaming checkpoints are stored in ``progress_root`` (default ``<root>/_progress``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        checkpoint_root: str | None = None,
    ):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = root or self.files.make_scratch_folder(get_checkpoint_dir(spark))
        self.progress_root = checkpoint_root or f"{self.root}/_progress"

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{table}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.progress_root}/{stream_name}"

    def exists(self, table: str) -> bool:
        """Return whether a table, partition or marker file exists."""
        return self.files.exists(self.path(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def create(self, table: str, rows: DataFrame) -> DataFrame:
        """Create a table and read it back. The table must not already exist."""
        create_table_writer(rows).parquet(self.path(table))
        return self.read(table, rows.schema)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, then read it back. A failed write leaves the table unchanged."""
        self.replace_with(table, create_table_writer(rows).parquet)
        return self.read(table, rows.schema)

    def replace_with(self, target_path: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then replace the target directory with its output."""
        staging_path = new_staging_path()
        write_fn(self.path(staging_path))
        self.swap_in(staging_path, target_path)

    def swap_in(self, staging_path: str, target_path: str) -> None:
        """Replace the target directory with staged output, keeping a timestamped backup under ``_previous``.

        Restore the backup if the staged output cannot be moved.
        """
        backup_path = (
            f"_previous/{target_path}/until={datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        if self.exists(target_path):
            self.files.rename(self.path(target_path), self.path(backup_path))
        try:
            self.publish(staging_path, target_path)
        except BaseException:
            if self.exists(backup_path):
                self.publish(backup_path, target_path)
            raise

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows and return the full table."""
        create_table_writer(rows).mode("append").parquet(self.path(table))
        return self.read(table, rows.schema)

    def add_part(self, partition_path: str, rows: DataFrame) -> None:
        """Atomically add a partition directory to a table, unless it already exists."""
        if not self.exists(partition_path):
            staging_path = new_staging_path()
            create_table_writer(rows).parquet(self.path(staging_path))
            self.publish(staging_path, partition_path)

    def publish(self, staging_path: str, target_path: str) -> None:
        """Commit a staging directory with a single rename, unless the target already exists."""
        if not self.exists(target_path):
            self.files.rename(self.path(staging_path), self.path(target_path))

    def parts(self, table: str, partition_key: str) -> list[str]:
        """Return the sorted values of the table's ``<partition_key>=<value>`` paths."""
        return sorted(
            path.rpartition("=")[2]
            for path in self.files.matching(f"{self.path(table)}/{partition_key}=*")
        )

    def numbered_parts(self, table: str, partition_key: str) -> list[int]:
        """Return the partition values as integers in ascending order."""
        return sorted(map(int, self.parts(table, partition_key)))


def create_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the standard table compression codec."""
    return rows.write.option("compression", TABLE_CODEC)


def new_staging_path() -> str:
    """Return a unique relative path for staging output before it is published."""
    return f"_drafts/{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage, tolerates executor loss and gives downstream plans accurate size statistics.
    """
    return Lakehouse(rows.sparkSession).create("rows", rows)
