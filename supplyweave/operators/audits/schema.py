"""Strict validation of messages against the producers' schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from supplyweave.functions.json_text import (
    STRING_MARKER,
    get_array_elements,
    is_json_object,
    let,
    mark_strings,
    get_member,
    members,
)
from supplyweave.functions.sql import is_in
from supplyweave.operators.messages import LOG_POSITION_COLUMNS, FEED_POSITION_ALIASES
from supplyweave.sources.feeds import Feed, Field

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = "(?:0|[1-9][0-9]{0,17})"
_FRACTION_PATTERN = r"(?:\.[0-9]{1,30})?"

# Patterns for the common formats of in-range numbers, keyed by (kind, minimum, maximum).
_NUMBER_PATTERNS = {
    ("integer", None, None): f"-?{_INTEGER_PATTERN}",
    ("integer", 0, None): _INTEGER_PATTERN,
    ("integer", 1, None): f"(?!0){_INTEGER_PATTERN}",
    ("number", 0, None): _INTEGER_PATTERN + _FRACTION_PATTERN,
    ("number", 0, 1): rf"(?:0{_FRACTION_PATTERN}|1(?:\.0)?)",
}


def schema_violations(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per distinct message and invalid field, with the field's dotted path and violation type.

    A field is ``missing``, ``unknown``, of the wrong ``type`` or has a disallowed ``value``; children of an
    invalid field are not checked. A message that is not a JSON object is ``malformed``, with an empty path.

    Nearly all messages are valid and list their fields in schema order. A regex fast path accepts those
    without parsing; only the rest are parsed, and only their violations are shuffled.
    """
    candidates = bronze.filter(
        rf"(raw_payload RLIKE r'^{_WHITESPACE_PATTERN}{_fast_path_pattern(feed.message)}{_WHITESPACE_PATTERN}\z') IS NOT TRUE"
    )
    validation_expr = let(
        "marked",
        mark_strings("raw_payload"),
        _object_violations("marked", "''", feed.message),
    )
    violations_expr = f"""IF({is_json_object("raw_payload")}, {validation_expr}, {_violation_array("''", "malformed")})"""
    violations = candidates.selectExpr(
        *LOG_POSITION_COLUMNS, f"inline({violations_expr})"
    )
    return violations.selectExpr(*FEED_POSITION_ALIASES, "path", "violation").distinct()


def _fast_path_pattern(field: Field) -> str:
    """Build a regex that matches only valid values of ``field``, though not every valid JSON representation."""
    comma = f"{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}"
    if field.kind in ("object", "list"):
        body = comma.join(
            f'"{child.name}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_fast_path_pattern(child)}'
            for child in field.fields
        )
        pattern = rf"\{{{_WHITESPACE_PATTERN}{body}{_WHITESPACE_PATTERN}\}}"
        if field.kind == "list":
            pattern = rf"\[{_WHITESPACE_PATTERN}{pattern}(?:{comma}{pattern})*+{_WHITESPACE_PATTERN}\]"
    elif field.kind in ("integer", "number"):
        pattern = _NUMBER_PATTERNS.get(
            (field.kind, field.minimum, field.maximum), "(?!)"
        )
    elif field.allowed:
        pattern = f'"(?:{"|".join(map(re.escape, field.allowed))})"'
    else:
        pattern = '"' + (field.pattern or r'[^"\\\x00-\x1f]*+') + '"'
    return f"(?:null|{pattern})" if field.nullable else pattern


def _violation_array(path: str, violation: str) -> str:
    return f"array(named_struct('path', {path}, 'violation', '{violation}'))"


def _object_violations(marked_json: str, prefix: str, field: Field) -> str:
    """Build a SQL array of the violations in a marked JSON object, prepending ``prefix`` to member paths."""
    names_var = f"{field.name}_names"
    values_var = f"{field.name}_values"
    expected_keys = ", ".join(
        f"'{STRING_MARKER}{child.name}'" for child in field.fields
    )
    unknown_violation = _violation_array(
        f"concat({prefix}, substr(extra, 2))", "unknown"
    )
    violations = [
        f"flatten(transform(array_except({names_var}, array({expected_keys})), extra -> {unknown_violation}))"
    ]
    for child in field.fields:
        path = f"concat({prefix}, '{child.name}')"
        is_present = f"array_contains({names_var}, '{STRING_MARKER}{child.name}')"
        violations.append(
            f"IF({is_present}, {_value_violations(get_member(values_var, child), path, child)}, {_violation_array(path, 'missing')})"
        )
    violations_expr = let(
        values_var,
        members(marked_json, field.fields),
        f"concat({', '.join(violations)})",
    )
    return let(names_var, f"json_object_keys({marked_json})", violations_expr)


def _value_violations(marked_json: str, path: str, field: Field) -> str:
    """Build a SQL array of the violations in one marked JSON value. A JSON null is passed in as SQL NULL."""
    if field.kind == "object":
        type_check = f"startswith({marked_json}, '{{')"
        content_violations = _object_violations(
            marked_json, f"concat({path}, '.')", field
        )
    elif field.kind == "list":
        element = Field(f"{field.name}_element", "object", fields=field.fields)
        element_violations = _value_violations(
            element.name, f"concat({path}, '.', string(place))", element
        )
        array_violations = f"flatten(transform({get_array_elements(marked_json)}, ({element.name}, place) -> {element_violations}))"
        type_check = f"startswith({marked_json}, '[')"
        content_violations = f"IF({marked_json} = '[]', {_violation_array(path, 'value')}, {array_violations})"
    else:
        type_check, value_check = _scalar_checks(marked_json, field)
        content_violations = (
            f"IF({value_check}, array(), {_violation_array(path, 'value')})"
        )
    is_allowed_null = f"{marked_json} IS NULL" if field.nullable else "false"
    return f"CASE WHEN {type_check} THEN {content_violations} WHEN {is_allowed_null} THEN array() ELSE {_violation_array(path, 'type')} END"


def _scalar_checks(marked_json: str, field: Field) -> tuple[str, str]:
    """Return two SQL predicates for a marked scalar: its JSON type check and its value constraint check."""
    constraints = []
    if field.kind in ("integer", "number"):
        number = f"try_cast({marked_json} AS DOUBLE)"
        type_check = (
            f"{number} % 1 = 0" if field.kind == "integer" else f"{number} IS NOT NULL"
        )
        bounds = ((">=", field.minimum), ("<=", field.maximum))
        constraints += [
            f"{number} {op} {bound}" for op, bound in bounds if bound is not None
        ]
    else:
        type_check = f"startswith({marked_json}, '{STRING_MARKER}')"
    if field.allowed:
        constraints.append(is_in(f"substr({marked_json}, 2)", field.allowed))
    if field.pattern:
        constraints.append(rf"substr({marked_json}, 2) RLIKE r'^{field.pattern}\z'")
    return type_check, " AND ".join(constraints) or "true"
