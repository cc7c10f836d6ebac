"""Tests for message, timestamp and date parsing. The malformed messages are synthetic."""

import json
from datetime import date, datetime

import pytest

from supplyweave.functions.instants import (
    format_iso_timestamp,
    parse_date,
    parse_timestamp,
    to_utc_timestamp_ntz,
    utc_date,
    utc_month,
)
from supplyweave.functions.sql import literal
from supplyweave.operators.messages import parse_events
from supplyweave.operators.relational import create_literal_df
from supplyweave.sources.feeds import ORDER_FEED
from tests.support.landing import MISSING, item, order
from tests.support.results import index_by_key, collect_records, rows, settings

NULL_ITEM = dict.fromkeys(item())


def parse_order_messages(spark, *messages, only=None):
    payload_rows = [
        (json.dumps(message) if isinstance(message, dict) else message,)
        for message in messages
    ]
    return collect_records(
        parse_events(
            create_literal_df(spark, "raw_payload STRING", payload_rows),
            ORDER_FEED,
            only,
        )
    )


def evaluate_expression(spark, expression, texts):
    return index_by_key(
        create_literal_df(spark, "text STRING", [(text,) for text in texts]),
        "text",
        expression,
    )


def test_payload_other_than_single_json_object_is_malformed_with_null_fields(spark):
    valid_json = json.dumps(order("E1"))
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        valid_json + ",",
    ]
    malformed += [
        "{'event_id': 'E1'}",
        '{"event_id": "E1",}',
        '{"event_id": "E1", "x": NaN}',
        '{"event_id": "E\n1"}',
    ]
    malformed += [
        valid_json + suffix
        for suffix in (
            ',"x":1',
            ',"content":{"event_id":"b"}',
            ",{}",
            '],"x":[{}',
            ',{}],"x":[{}',
        )
    ]
    for event in parse_order_messages(spark, *malformed):
        payload = event.pop("raw_payload")
        assert event.pop("well_formed") is False, payload
        assert set(event.values()) == {None}, payload


def test_json_object_is_well_formed_regardless_of_schema(spark):
    events = parse_order_messages(
        spark,
        "{}",
        ' \n{ "other" : [1, {"event_id": "inner"}] }\t',
        '{"payload": 5, "Event_Id": "E"}',
    )
    assert [(event["well_formed"], event["event_id"]) for event in events] == [
        (True, None)
    ] * 3


@pytest.mark.parametrize("ansi", [True, False])
def test_numeric_fields_accept_only_type_compatible_json_numbers(spark, ansi):
    values = [7, -(2**31), 2**31, 2.0, 1.5, "7", "NaN", True, None, [7], MISSING]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        events = parse_order_messages(
            spark,
            *(
                order("E", order_total=value, items=[item(quantity=value)])
                for value in values
            ),
        )
    assert [event["items"][0]["quantity"] for event in events] == [7, -(2**31)] + [
        None
    ] * 9
    assert [event["order_total"] for event in events] == values[:5] + [None] * 6
    assert {
        (event["order_id"], event["items"][0]["line_total"]) for event in events
    } == {("O-E", 10.0)}


@pytest.mark.parametrize("order_total", [1, "unreadable"])
def test_string_fields_preserve_strings_and_read_other_values_as_json(
    spark, order_total
):
    values = [" Å~ ", "", 'say "quantity": "1" \\', 12, 1.5, False, {"a": ["b"]}]
    events = parse_order_messages(
        spark,
        *(order("E", customer_id=value, order_total=order_total) for value in values),
    )
    assert [event["customer_id"] for event in events] == values[:3] + [
        "12",
        "1.5",
        "false",
        '{"a":["b"]}',
    ]


@pytest.mark.parametrize("order_total", ["1", '"unreadable"'])
@pytest.mark.parametrize("other_item", ["{}", "7"])
def test_string_fields_preserve_number_formatting_and_nested_strings(
    spark, order_total, other_item
):
    raw_values = [
        "1.10",
        "1.00",
        "12345678901234567890.5",
        "-0",
        "1e2",
        "1E999",
        '{"quantity":"5","n":[2.50]}',
    ]
    template = '{"event_version": @, "payload": {"order_total": %s, "items": [{"product_id": @}, %s]}}'
    messages = [
        (template % (order_total, other_item)).replace("@", raw_value)
        for raw_value in raw_values
    ]
    envelope_only_messages = [
        f'{{"event_version": "1.0", "correlation_id": {raw_value}}}'
        for raw_value in raw_values
    ]
    events = parse_order_messages(spark, *messages, *envelope_only_messages)
    assert [event["event_version"] for event in events[: len(messages)]] == raw_values
    assert [
        event["items"][0]["product_id"] for event in events[: len(messages)]
    ] == raw_values
    assert [event["correlation_id"] for event in events[len(messages) :]] == raw_values


def test_unicode_escaped_key_resolves_to_same_field(spark):
    events = parse_order_messages(
        spark,
        r'{"payload": {"order_tota\u006c": "9"}}',
        r'{"payload": {"order_tota\u006c": 9}}',
    )
    assert [event["order_total"] for event in events] == [None, 9.0]


def test_duplicate_keys_use_last_value_even_if_invalid(spark):
    events = parse_order_messages(
        spark,
        '{"event_id": "first", "event_id": "last", "payload": {"order_total": "x", "order_total": 2}}',
        '{"event_id": "first", "event_id": null, "payload": {"order_total": 2, "order_total": "3"}}',
    )
    assert [(event["event_id"], event["order_total"]) for event in events] == [
        ("last", 2.0),
        (None, None),
    ]


def test_mixed_type_array_preserves_object_elements(spark):
    mixed_items = [
        5,
        item("A"),
        None,
        json.dumps(item("B")),
        [item("C")],
        item("D", quantity="2"),
    ]
    mixed_event, *other_events = parse_order_messages(
        spark,
        *(
            order("E", items=items)
            for items in (mixed_items, item(), "none", MISSING, [])
        ),
    )
    lines = [line or NULL_ITEM for line in mixed_event["items"]]
    assert lines == [
        NULL_ITEM,
        item("A"),
        NULL_ITEM,
        NULL_ITEM,
        NULL_ITEM,
        item("D", quantity=None),
    ]
    assert [(event["items"], event["order_total"]) for event in other_events] == [
        (None, 10.0)
    ] * 3 + [([], 10.0)]


def test_parses_fields_after_mixed_type_array(spark):
    message = '{"payload": {"items": [1, {"order_id": "inner"}], "order_id": "O1"}, "event_id": "E1"}'
    (event,) = parse_order_messages(spark, message)
    assert (event["event_id"], event["order_id"], len(event["items"])) == (
        "E1",
        "O1",
        2,
    )


def test_field_projection_still_validates_entire_message(spark):
    valid_json = json.dumps(order("E1"))
    events = parse_order_messages(spark, valid_json, valid_json[:-5], only=["event_id"])
    assert [(event["well_formed"], event["event_id"]) for event in events] == [
        (True, "E1"),
        (False, None),
    ]


def test_parse_timestamp_accepts_iso_8601_and_defaults_to_utc(spark):
    valid_cases = {
        "2026-03-01T08:05:09.12Z": datetime(2026, 3, 1, 8, 5, 9, 120000),
        "2026-03-01T08:05:09.123456789Z": datetime(2026, 3, 1, 8, 5, 9, 123456),
        "2026-03-01T01:00:00+02:00": datetime(2026, 2, 28, 23),
        "2026-03-01T01:00-0130": datetime(2026, 3, 1, 2, 30),
        "2026-03-01T08:05:09": datetime(2026, 3, 1, 8, 5, 9),
        "2026-03-01 08:05:09.5": datetime(2026, 3, 1, 8, 5, 9, 500000),
        "2026-03-01": datetime(2026, 3, 1),
        "20260301T080509Z": datetime(2026, 3, 1, 8, 5, 9),
        "2026-03-01T08:05:09,5Z": datetime(2026, 3, 1, 8, 5, 9, 500000),
        "2026-03-01T08+02": datetime(2026, 3, 1, 6),
    }
    invalid_inputs = [
        "",
        "2026",
        "08:05:09",
        "now",
        "2026-02-30T00:00:00Z",
        "2026-03-01T25:00:00Z",
        "1772352309",
        None,
    ]
    assert evaluate_expression(
        spark, parse_timestamp("text"), [*valid_cases, *invalid_inputs]
    ) == valid_cases | dict.fromkeys(invalid_inputs)


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid_inputs = [
        "2026-02-29",
        "2026-2-3",
        "2026-02",
        " 2026-02-03",
        "2026-02-03T00:00:00Z",
        "2026-02-03\n",
        None,
    ]
    expected = {"2028-02-29": date(2028, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, parse_date("text"), expected) == expected


def test_date_month_and_formatted_timestamp_use_utc(spark):
    text_df = create_literal_df(
        spark, "text STRING", [("2026-01-31T23:59:59.12Z",), ("2026-02-01T00:00:00Z",)]
    )
    timestamps_df = text_df.selectExpr(f"{parse_timestamp('text')} AS at")
    assert rows(
        timestamps_df,
        utc_date("at"),
        utc_month("at"),
        format_iso_timestamp(to_utc_timestamp_ntz("at")),
    ) == [
        (date(2026, 1, 31), "2026-01", "2026-01-31T23:59:59.120000"),
        (date(2026, 2, 1), "2026-02", "2026-02-01T00:00:00"),
    ]


def test_sql_literals_round_trip(spark):
    values = ("it's a \\ '); --", "${spark.master}", "", 0.1, 1e-30, -3, True, None)
    assert tuple(spark.range(1).selectExpr(*map(literal, values)).first()) == values
