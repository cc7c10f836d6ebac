"""Tests for data quality rules, suites and gates."""

import pytest

from supplyweave.operators.quality import rules, suites
from supplyweave.operators.quality.evaluation import evaluate_rules
from supplyweave.operators.quality.suites import RuleSuite
from supplyweave.operators.relational import create_literal_df
from supplyweave.plans import quality
from supplyweave.queries.quality import event_validation_job
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
)
from tests.support.landing import movement, order, scorecard, shipment
from tests.support.results import index_by_key, rows

SAMPLE_SCHEMA = "id STRING, kind STRING, share DOUBLE"
SAMPLE_ROWS = [
    ("a", "store", 0.0),
    ("a", "store", 1.0),
    ("b", "depot", -0.5),
    (None, None, None),
    (None, "store", 2.0),
]


def test_each_rule_type_reports_failed_and_total_counts(spark):
    expected_counts = {
        rules.table_exists(): (0, 1),
        rules.row_count(6): (1, 5),
        rules.not_null("id"): (2, 5),
        rules.unique_key("id"): (2, 5),
        rules.unique_key("id", "share"): (0, 5),
        rules.expected_value("kind", "store"): (2, 5),
        rules.allowed_values("kind", ["store", "depot"]): (1, 5),
        rules.numeric_range("share"): (3, 5),
        rules.non_negative("share"): (2, 5),
        rules.non_negative("share", null_passes=True): (1, 5),
        rules.referential_integrity("id", "parents", "key"): (2, 5),
        rules.referential_integrity("id", "lost"): (3, 5),
        rules.conditional_referential_integrity(
            "id", "kind", "depot", "parents", "key"
        ): (0, 1),
    }
    parents_df = create_literal_df(
        spark, "key STRING", [("b",), ("b",), ("A",), (None,)]
    )
    results_df = evaluate_rules(
        spark,
        {
            "things": create_literal_df(spark, SAMPLE_SCHEMA, SAMPLE_ROWS),
            "parents": parents_df,
        },
        {"things": [*expected_counts]},
    )
    actual_counts = index_by_key(
        results_df, "description", "failed_count", "total_count"
    )
    assert actual_counts == {
        rule.description: counts for rule, counts in expected_counts.items()
    }
    assert results_df.filter("(status = 'PASS') != (failed_count = 0)").isEmpty()


def test_suites_have_expected_rule_counts():
    rule_counts = {
        name: sum(map(len, suite.rules.values()))
        for name, suite in suites.SUITES.items()
    }
    assert rule_counts == {
        "bronze_events": 40,
        "silver_masters": 27,
        "silver_events": 58,
        "gold_supply": 46,
        "gold_demand": 44,
        "gold_tables": 90,
    }


def test_report_lists_critical_failures_then_warnings_then_passes(spark, lake):
    lake.replace("gold/things", create_literal_df(spark, SAMPLE_SCHEMA, SAMPLE_ROWS))
    checks = [
        rules.row_count(),
        *rules.as_warnings(rules.not_null("id")),
        *map(rules.not_null, ["share", "kind"]),
    ]
    results_df = evaluate_rules(
        spark, {"things": lake.read("gold/things")}, {"things": checks}
    )
    report_df = quality.run_ignoring_gate_failure(
        quality.gate, lake, "things", results_df, "test", None
    )
    assert [row.column_name for row in report_df.collect()] == [
        "kind",
        "share",
        "id",
        "",
    ]


def test_gate_saves_results_then_raises_with_all_critical_failures(spark, lake):
    lake.replace("gold/things", create_literal_df(spark, SAMPLE_SCHEMA, SAMPLE_ROWS))
    checks = {
        "things": [
            rules.row_count(),
            rules.not_null("id"),
            *rules.as_warnings(rules.not_null("kind")),
        ],
        "absent": [rules.table_exists(), rules.not_null("id")],
    }
    with pytest.raises(quality.QualityGateError) as exc_info:
        quality.validate(lake, RuleSuite("nightly", "gold", "gold", checks), "staging")
    assert [line.split(":")[0] for line in str(exc_info.value).splitlines()[1:]] == [
        "- absent.table_exists",
        "- things.id.not_null",
    ]
    assert rows(
        lake.read(quality.RESULTS_TABLE), "rule_name", "status", "environment"
    ) == [
        ("absent.table_exists", "FAIL", "staging"),
        ("things.id.not_null", "FAIL", "staging"),
        ("things.kind.not_null", "FAIL", "staging"),
        ("things.row_count", "PASS", "staging"),
    ]


def test_warnings_pass_gate_and_run_history_handles_schema_evolution(spark, lake):
    lake.replace("gold/things", create_literal_df(spark, SAMPLE_SCHEMA, SAMPLE_ROWS))
    quality.validate(
        lake,
        RuleSuite(
            "lenient", "gold", None, {"things": rules.as_warnings(rules.not_null("id"))}
        ),
    )
    quality.run_ignoring_gate_failure(
        quality.validate,
        lake,
        RuleSuite("exacting", "gold", "gold", {"things": [rules.not_null("kind")]}),
    )
    assert rows(quality.get_run_history(lake)) == [
        (1, "things", None, 1, 1, 2, True),
        (2, "things", "gold", 1, 1, 1, False),
    ]


def test_valid_data_passes_all_gates_and_failed_gate_skips_downstream_tasks(
    spark, landing, lake
):
    landing.land_sound_masters()
    event_builders = {
        ORDER_FEED: order,
        INVENTORY_FEED: movement,
        SHIPMENT_FEED: shipment,
        PERFORMANCE_FEED: scorecard,
    }
    for feed, build_event in event_builders.items():
        landing.send(feed, build_event("E1"))
    result_columns = ("task_order", "task_status", "rule_count", "failed_rule_count")
    assert rows(
        event_validation_job(spark, landing.path, lake.root), *result_columns
    ) == [
        (1, "SUCCEEDED", None, None),
        (2, "SUCCEEDED", 40, 0),
        (3, "SUCCEEDED", 58, 0),
        (4, "SUCCEEDED", 90, 0),
    ]
    landing.send(ORDER_FEED, order("E2", customer_id="stranger"))
    assert rows(event_validation_job(spark, landing.path, lake.root), *result_columns)[
        2:
    ] == [
        (3, "FAILED", 58, 1),
        (4, "SKIPPED", None, None),
    ]
    assert lake.read(quality.RESULTS_TABLE).count() == (40 + 58 + 90) + (40 + 58)
