"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplyweave.sources.lakehouse import Lakehouse

VERSION_METADATA_COLUMNS = ("_first_version", "_last_version", "_updated_at")


class KeyedTable:
    """A table with one row per key, maintained by versioned upserts.

    Each upsert atomically publishes one new directory. An interrupted upsert leaves the table
    unchanged, and retrying a committed version is a no-op.
    Up to ``max_changes`` consecutive upserts write only their own rows to ``changes=<version>``; the next
    compacts the table into ``snapshot=<version>``, which supersedes all earlier directories.

    For each key, the row with the highest ``precedence`` values is kept, with ties going to the latest upsert.
    Each row records the versions that first and last wrote it, and its update timestamp.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        max_changes: int = 0,
    ):
        self.lake = lake
        self.table = table
        self.key = tuple(key)
        self.precedence = tuple(precedence)
        self.max_changes = max_changes

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self._live_folders(), default=0)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the table, optionally as it was prior to version ``before``. Return ``None`` if nothing was written."""
        version_dirs = self._live_folders(before)
        if not version_dirs:
            return None
        df = self._scan(version_dirs)
        return df if len(version_dirs) == 1 else self._winners(df)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite all columns of rows with matching keys, even with nulls, and insert rows with new keys.

        ``df`` must have one row per key. Return ``False`` without evaluating it if the version is already committed.
        """
        version_dirs = self._live_folders()
        latest_version = max(version_dirs, default=0)
        if version is None:
            version = latest_version + 1
        elif version_dirs and version <= latest_version:
            return False
        df = df.selectExpr(
            "*",
            f"{version} AS _first_version",
            f"{version} AS _last_version",
            "current_timestamp() AS _updated_at",
        )
        kind = "changes" if 0 < len(version_dirs) <= self.max_changes else "snapshot"
        if version_dirs and kind == "snapshot":
            df = self._winners(
                df.unionByName(self._scan(version_dirs), allowMissingColumns=True)
            )
        self.lake.add_part(f"{self.table}/{kind}={version}", df)
        return True

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return the directories of the latest snapshot and subsequent changes, keyed by version."""
        snapshots, changes = (
            [
                version
                for version in self.lake.numbered_parts(self.table, kind)
                if before is None or version < before
            ]
            for kind in ("snapshot", "changes")
        )
        if not snapshots:
            return {}
        base = snapshots[-1]
        return {base: f"snapshot={base}"} | {
            version: f"changes={version}" for version in changes if version > base
        }

    def _scan(self, version_dirs: dict[int, str]) -> DataFrame:
        paths = (
            self.lake.path(f"{self.table}/{version_dir}")
            for version_dir in version_dirs.values()
        )
        return self.lake.spark.read.option(
            "mergeSchema", len(version_dirs) > 1
        ).parquet(*paths)

    def _winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Window partitions stay small because each key has about one row per directory."""
        partition_by = ", ".join(self.key)
        order_by = ", ".join(
            f"{column} DESC" for column in (*self.precedence, "_last_version")
        )
        ranked_df = df.selectExpr(
            "* EXCEPT (_first_version)",
            f"min(_first_version) OVER (PARTITION BY {partition_by} ORDER BY {order_by} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _first_version",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _place",
        )
        return ranked_df.filter("_place = 1").drop("_place")
