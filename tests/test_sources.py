"""Tests for table storage, checkpoint directories and the Kafka source."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from supplyweave.operators.events import ORDERS
from supplyweave.operators.messages import to_bronze
from supplyweave.operators.relational import create_literal_df
from supplyweave.session import map_concurrently
from supplyweave.sources import json_lines
from supplyweave.sources.feeds import FEED_SCHEMA, ORDER_FEED
from supplyweave.sources.kafka import KafkaFeeds, to_feed_records
from supplyweave.sources.keyed_table import KeyedTable
from supplyweave.sources.lakehouse import get_checkpoint_dir, materialise
from supplyweave.sources.landing import Landing
from supplyweave.streaming.bronze import ingest
from supplyweave.streaming.silver import load_from_bronze
from tests.support.landing import order
from tests.support.results import index_by_key, rows, settings

SAMPLE_SCHEMA = "id STRING, value INT"


@pytest.mark.parametrize("max_changes", [0, 2])
def test_upserts_replace_whole_rows_and_delete_nothing(spark, lake, max_changes):
    table = KeyedTable(lake, "things", ["id"], max_changes=max_changes)
    assert table.read() is None
    for batch in ([("a", 1), ("b", 1)], [("b", None), ("c", 2)], [], [("c", 4)]):
        table.upsert(create_literal_df(spark, SAMPLE_SCHEMA, batch))
    rows_by_id = index_by_key(
        table.read(), "id", "value", "_first_version", "_last_version"
    )
    assert rows_by_id == {"a": (1, 1, 1), "b": (None, 1, 2), "c": (4, 2, 4)}
    assert index_by_key(table.read(before=4), "id", "value") == {
        "a": 1,
        "b": None,
        "c": 2,
    }


def test_precedence_overrides_recency_and_replayed_version_is_ignored(spark, lake):
    table = KeyedTable(lake, "things", ["id"], precedence=["value"], max_changes=5)
    for version, value in ((0, 5), (1, 3), (1, 9)):
        table.upsert(create_literal_df(spark, SAMPLE_SCHEMA, [("a", value)]), version)
    assert index_by_key(table.read(), "id", "value") == {"a": 5}


def test_upsert_works_without_success_markers(spark, lake):
    table = KeyedTable(lake, "things", ["id"])
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}):
        table.upsert(create_literal_df(spark, SAMPLE_SCHEMA, [("a", 1)]))
    assert not lake.exists("things/snapshot=1/_SUCCESS")
    assert index_by_key(table.read(), "id", "value") == {"a": 1}


def test_failed_upsert_leaves_table_unchanged(spark, lake):
    table = KeyedTable(lake, "things", ["id"])
    table.upsert(create_literal_df(spark, SAMPLE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS id", "IF(id < 3, 2, raise_error('simulated crash')) AS value"
    )
    with pytest.raises(PySparkException, match="simulated crash"):
        table.upsert(failing_df)
    assert index_by_key(table.read(), "id", "value") == {"a": 1}
    table.upsert(
        create_literal_df(
            spark, f"{SAMPLE_SCHEMA}, added STRING", [("b", 2, "new column")]
        )
    )
    assert index_by_key(table.read(), "id", "value", "added") == {
        "a": (1, None),
        "b": (2, "new column"),
    }


def test_replace_preserves_table_on_failure_and_backs_it_up_on_success(spark, lake):
    lake.replace("gold/things", spark.range(2))
    with pytest.raises(PySparkException, match="simulated crash"):
        lake.replace(
            "gold/things",
            spark.range(4).selectExpr(
                "IF(id < 3, id, raise_error('simulated crash')) AS id"
            ),
        )
    assert rows(lake.read("gold/things")) == [(0,), (1,)]
    assert rows(
        lake.replace(
            "gold/things", lake.read("gold/things").selectExpr("id + 5 AS other")
        )
    ) == [(5,), (6,)]
    assert rows(lake.read("_previous/gold/things"), "id") == [(0,), (1,)]


def test_replace_rolls_back_when_staging_rename_fails(spark, lake, monkeypatch):
    lake.replace("gold/things", spark.range(2))
    original_rename = lake.files.rename

    def fail_staging_rename(source, destination):
        if "/_drafts/" in source:
            raise OSError("simulated outage")
        original_rename(source, destination)

    monkeypatch.setattr(lake.files, "rename", fail_staging_rename)
    with pytest.raises(OSError, match="simulated outage"):
        lake.replace("gold/things", spark.range(5))
    assert rows(lake.read("gold/things")) == [(0,), (1,)]


def test_kafka_rate_limit_applies_only_to_bronze_ingestion(spark):
    feeds = KafkaFeeds(
        spark,
        "broker.test:9092",
        {ORDER_FEED.name: "orders"},
        {"maxOffsetsPerTrigger": "9"},
    )
    assert "maxOffsetsPerTrigger" in feeds.reader_options(ORDER_FEED, in_portions=True)
    assert "maxOffsetsPerTrigger" not in feeds.reader_options(ORDER_FEED)


def test_materialise_writes_to_session_checkpoint_dir(spark):
    file, *_ = materialise(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_json_lines_writes_one_line_per_message_and_skips_blanks_on_read(
    spark, tmp_path
):
    messages_df = create_literal_df(
        spark,
        "raw_payload STRING",
        [('{"a":\r\n"Å"}',), (None,), (" \t",), ("no json",)],
    )
    json_lines.write_lines(messages_df, str(tmp_path / "lines"))
    assert (
        sum(
            file.read_bytes().count(b"\n")
            for file in Path(tmp_path / "lines").glob("part-*")
        )
        == 4
    )
    assert rows(json_lines.read_lines(spark, str(tmp_path / "lines"))) == [
        ("no json",),
        ('{"a":  "Å"}',),
    ]


def test_kafka_records_are_converted_to_feed_schema(spark):
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP, timestampType INT"
    feed_df = to_feed_records(
        create_literal_df(
            spark,
            kafka_schema,
            [("C1", "{}", "orders", 2, 7, "2026-01-01T00:00:00Z", 1)],
        )
    )
    assert feed_df.dtypes == create_literal_df(spark, FEED_SCHEMA).dtypes
    assert rows(to_bronze(feed_df, ORDER_FEED))[0][:5] == ("C1", "{}", "orders", 2, 7)


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def append_reciprocal(number):
        results.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, append_reciprocal, [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_all_write_methods_use_zstd_compression(spark, landing, lake):
    landing.send(ORDER_FEED, order("E1"))
    ingest(lake, Landing(spark, landing.path), ORDER_FEED)
    orders_df = load_from_bronze(lake, ORDERS)
    for write in (lake.create, lake.replace, lake.append, lake.add_part):
        write(f"gold/{write.__name__}", orders_df)
    for layer in ("bronze", "silver", "gold"):
        footers = [
            pq.read_metadata(file) for file in Path(lake.path(layer)).rglob("*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
