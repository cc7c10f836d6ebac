"""Tests for the CLI and settings loading."""

from pathlib import Path

import pytest

from supplyweave import cli
from supplyweave.settings import Settings
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
)
from tests.support.landing import movement, order, scorecard, shipment
from tests.support.results import rows

EXAMPLE_SETTINGS_PATH = str(Path(__file__).parents[1] / "settings.example.toml")


def test_nightly_jobs_run_in_sequence(spark, landing, lake, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run(*command):
        return cli.main(
            [
                "--landing",
                landing.path,
                "--lake",
                lake.root,
                "--environment",
                "test",
                *command,
            ]
        )

    landing.land_sound_masters()
    landing.send(ORDER_FEED, order("E1"), None)
    landing.send(INVENTORY_FEED, movement("E1", stock=3))
    landing.send(SHIPMENT_FEED, shipment("E1"))
    landing.send(PERFORMANCE_FEED, scorecard("E1"))
    assert run("update") == run("history") == run("export-graph") == 2
    assert "Load the masters first" in capsys.readouterr().err
    assert run("query", "silver_orders") == run("load-masters") == 0
    assert rows(lake.read("results/silver_orders"), "event_id") == [("E1",)]
    assert run("validated-update") == 1
    assert "orders_events_raw.raw_payload.not_null" in capsys.readouterr().err
    assert lake.read("silver/silver_orders").count() == 1

    assert (
        run("validate", "silver_masters")
        == run("load-graph")
        == run("validate-graph")
        == run("history")
        == 0
    )
    assert (
        run("follow", "stockout_alerts")
        == run("report", "risk_urgent_replenishment")
        == 0
    )
    assert rows(lake.read("gold/stockout_alerts"), "location_id") == [("S1",)]
    assert rows(
        lake.read("reports/risk_urgent_replenishment"), "warehouse_id", "product_id"
    ) == [("W1", "P1")]


def test_options_override_settings_file_and_secrets_come_from_env_vars(
    spark, monkeypatch
):
    # Dummy credential for testing.
    monkeypatch.setenv("KAFKA_JAAS_CONFIG", "password=not-a-real-one")
    settings = Settings.load(EXAMPLE_SETTINGS_PATH, environment="staging", lake=None)
    assert (settings.environment, settings.lake) == (
        "staging",
        "hdfs:///data/supply/lake",
    )
    feeds = settings.feeds(spark)
    options = feeds.reader_options(PERFORMANCE_FEED)
    assert options["subscribe"] == "supplier-performance"
    assert options["kafka.sasl.jaas.config"] == "password=not-a-real-one"
    assert "password" not in repr(feeds)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [('lake = "x"', "Missing.*landing"), ('lak = "x"', "Unknown.*lak")],
)
def test_missing_or_unknown_settings_are_rejected(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Settings.load(str(tmp_path / "settings.toml"))
