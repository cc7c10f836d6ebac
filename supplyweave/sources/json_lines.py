"""Read and write feeds as JSON Lines files for archiving and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(bronze_df: DataFrame, path: str) -> None:
    """Write one line per message to ``path``. Line breaks become spaces and null messages become empty lines."""
    lines_df = bronze_df.selectExpr(
        r"coalesce(replace(replace(raw_payload, '\n', ' '), '\r', ' '), '') AS line"
    )
    lines_df.write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines into ``raw_payload`` without parsing, so malformed records cannot fail the read."""
    return (
        spark.read.schema("raw_payload STRING")
        .text(path)
        .filter(r"raw_payload RLIKE r'(?U)\S'")
    )
