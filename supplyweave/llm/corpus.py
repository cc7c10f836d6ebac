"""Document table conventions and DataFrame helpers shared by all corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, max_by, struct, to_json

from supplyweave.sources.files import FileSystemClient
from supplyweave.sources.lakehouse import Lakehouse, get_checkpoint_dir, materialise

Materializer = Callable[[DataFrame], DataFrame]

_ID_AND_TEXT = ("CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text")
_MAX_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because no result could reference them. For duplicate ids, the row with the
    lexicographically greatest text is kept. Only rows with duplicate ids are shuffled.
    """
    valid_df = docs.filter("doc_id IS NOT NULL")
    duplicate_ids_df = valid_df.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids_df.isEmpty():
        return valid_df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct("text", to_json(row_struct))).alias("chosen")
    deduped_df = (
        filter_by_ids(valid_df, duplicate_ids_df)
        .groupBy("doc_id")
        .agg(max_row)
        .select("chosen.*")
    )
    return exclude_ids(valid_df, duplicate_ids_df).union(deduped_df)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id. Null texts become empty; other columns are ignored."""
    return deduplicate_documents(docs.selectExpr(*_ID_AND_TEXT))


def select_texts_with_rows(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but add a ``row`` struct of all original columns, with any non-null text emptied."""
    # Arrow fills the fields of a null struct with nulls, so every field must be nullable.
    row_struct = (
        struct("*")
        .withField("text", expr("left(text, 0)"))
        .cast(docs.schema.toNullable())
    )
    return deduplicate_documents(docs).select(
        *map(expr, _ID_AND_TEXT), row_struct.alias("row")
    )


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids_df`` (left semi join)."""
    return _join_ids(docs, ids_df, "left_semi")


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_df`` (left anti join)."""
    return _join_ids(docs, ids_df, "left_anti")


def materialize(df: DataFrame, write: Materializer = materialise) -> DataFrame:
    """Materialize ``df`` in shared storage. Its shuffle files are no longer needed, so Spark deletes them at once."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return write(df)


def materialize_bucketed(
    dfs: Sequence[DataFrame], column: str, num_buckets: int
) -> DataFrame:
    """Materialize ``dfs`` sequentially into one bucketed table that Spark can group by ``column`` without a shuffle."""
    spark = dfs[0].sparkSession
    table_name = f"supplyweave_{uuid.uuid4().hex}"
    # Parquet v2 uses delta encoding, which stores sorted integers compactly.
    options = {
        "path": unquote(FileSystemClient(spark).uri(Lakehouse(spark).path("rows"))),
        "parquet.writer.version": "v2",
    }
    dfs[0].limit(0).write.bucketBy(num_buckets, column).saveAsTable(
        table_name, "parquet", **options
    )
    try:
        with _shuffle_cleanup_enabled(spark):
            for df in dfs:
                df.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        # The table is external, so this removes only the catalog entry and keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def working_storage(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for temporary tables read only inside the ``with`` block. They are deleted on exit."""
    with FileSystemClient(spark).temporary_folder(
        get_checkpoint_dir(spark)
    ) as temp_dir:
        lake = Lakehouse(spark, temp_dir)
        yield lambda df: materialize(df, partial(lake.create, uuid.uuid4().hex))


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that references it, but does
    not inline the output of a generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases only the ASCII letters A-Z."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _join_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting small id sets to avoid shuffling the documents."""
    lookup_df = materialize(ids_df.select("doc_id"))
    right_df = (
        broadcast(lookup_df) if lookup_df.count() <= _MAX_BROADCAST_IDS else lookup_df
    )
    return docs.join(right_df, docs["doc_id"] == lookup_df["doc_id"], how)
