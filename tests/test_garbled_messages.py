"""Fuzz the parser and schema check against Python's JSON decoder, using thousands of mutated synthetic messages."""

import json
import re
from random import Random

import pytest

from supplyweave.operators.audits.schema import schema_violations
from supplyweave.operators.messages import parse_events
from supplyweave.plans.tables import TableResolver
from supplyweave.sources.feeds import (
    INVENTORY_FEED,
    ORDER_FEED,
    PERFORMANCE_FEED,
    SHIPMENT_FEED,
    Field,
)
from tests.support.landing import item, movement, order, scorecard, shipment
from tests.support.results import collect_records, rows

VALID_MESSAGES = {
    ORDER_FEED: order("E", items=[item("A"), item("B")]),
    INVENTORY_FEED: movement("E"),
    SHIPMENT_FEED: shipment("E"),
    PERFORMANCE_FEED: scorecard("E"),
}
JSON_TOKEN_PATTERN = re.compile(r'"[^"]*"|-?[\d.]+|null|\{[^{}]*\}|\[[^\[\]]*\]')
FUZZ_VALUES = 'null true 0 -0 -1 1.0 1.5 1e0 01 2147483648 "" "3" "~" [] [1] {}'.split()
FUZZ_CHARACTERS = '{}[]":,\\ \n\t-.0e~å'


def mutate_json(rng, text):
    """Randomly append a member, replace a key, value or whole object, or insert, delete or overwrite a character."""
    if rng.random() < 0.05:
        return f'{text}{rng.choice(["", "]", "}"])},"{rng.choice(["key", "content"])}":{rng.choice(FUZZ_VALUES)}'
    if rng.random() < 0.7 and (
        token := JSON_TOKEN_PATTERN.search(
            text, rng.choice([m.end() for m in re.finditer("[ {[]", text)])
        )
    ):
        return text[: token.start()] + rng.choice(FUZZ_VALUES) + text[token.end() :]
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *FUZZ_CHARACTERS])
        + text[position + rng.randrange(2) :]
    )


def decode_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_decoded_value(actual, value, field):
    """Return whether ``actual`` is the expected parser output for a decoded JSON value."""
    if field.kind == "object":
        members = value if isinstance(value, dict) else {}
        return all(
            matches_decoded_value(
                (actual or {}).get(child.name), members.get(child.name), child
            )
            for child in field.fields
        )
    if field.kind == "list" and isinstance(value, list):
        return all(
            matches_decoded_value(*pair, Field("", "object", fields=field.fields))
            for pair in zip(actual, value, strict=True)
        )
    if field.kind in ("timestamp", "date"):
        return actual is None or actual.isoformat()[:4] == value[:4]
    if field.kind == "text":
        return (
            actual == value
            if value is None or isinstance(value, str)
            else json.loads(actual) == value
        )
    fits_type = {
        "integer": type(value) is int and -(2**31) <= value < 2**31,
        "number": type(value) in (int, float),
    }
    return actual == (value if fits_type.get(field.kind) else None)


def violations(value, field, path):
    """Recursively validate a decoded value against its field, returning the path and kind of each violation."""
    allowed_types = {
        "object": [dict],
        "list": [list],
        "integer": [int, float],
        "number": [int, float],
    }.get(field.kind, [str])
    if type(value) not in allowed_types or (field.kind == "integer" and value % 1):
        return [] if value is None and field.nullable else [(path, "type")]
    if field.kind == "object":
        errors = [
            ((*path, name), "unknown")
            for name in value.keys() - {child.name for child in field.fields}
        ]
        for child in field.fields:
            child_path = (*path, child.name)
            errors += (
                violations(value[child.name], child, child_path)
                if child.name in value
                else [(child_path, "missing")]
            )
        return errors
    if field.kind == "list" and value:
        element_field = Field("", "object", fields=field.fields)
        return [
            error
            for i, element in enumerate(value)
            for error in violations(element, element_field, (*path, str(i)))
        ]
    violates_constraint = (
        value == []
        or (field.allowed and value not in field.allowed)
        or (field.pattern and not re.fullmatch(field.pattern, value))
        or (field.minimum is not None and value < field.minimum)
        or (field.maximum is not None and value > field.maximum)
    )
    return [(path, "value")] if violates_constraint else []


@pytest.fixture(params=VALID_MESSAGES, ids=lambda feed: feed.name)
def garbled(request, spark, landing):
    """Send fuzzed messages and return the feed, its bronze table, and the raw messages indexed by offset."""
    feed, rng = request.param, Random(11)
    messages = [mutate_json(rng, json.dumps(VALID_MESSAGES[feed])) for _ in range(2000)]
    messages += [mutate_json(rng, text) for text in messages]
    landing.send(feed, *messages)
    return feed, TableResolver.landed(spark, landing.path)[feed.bronze_table], messages


def test_parser_matches_python_json_decoder(garbled):
    feed, bronze_df, messages = garbled
    for event in collect_records(parse_events(bronze_df, feed)):
        text = messages[event["eventhub_offset"]]
        assert event["well_formed"] == (decode_json_object(text) is not None), text
        assert matches_decoded_value(
            event | {"payload": event}, decode_json_object(text), feed.message
        ), text


def test_schema_check_matches_reference_validator(garbled):
    feed, bronze_df, messages = garbled
    actual_by_offset = {}
    for offset, path, violation in rows(
        schema_violations(bronze_df, feed), "msg_offset", "path", "violation"
    ):
        actual_by_offset.setdefault(offset, []).append((path, violation))
    for offset, text in enumerate(messages):
        expected = (
            [((), "malformed")]
            if decode_json_object(text) is None
            else violations(decode_json_object(text), feed.message, ())
        )
        assert actual_by_offset.get(offset, []) == sorted(
            (".".join(path), violation) for path, violation in expected
        ), text
