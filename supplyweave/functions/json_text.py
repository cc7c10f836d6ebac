"""SQL expressions for strict JSON parsing that never raises, built on ``from_json``.

On its own, ``from_json`` accepts trailing content, returns partial results for malformed input, discards a whole
array for one bad element, and reformats numbers that it reads as strings. These expressions handle those cases,
and do extra work only for the few messages where the initial typed parse finds a problem.

Those messages are reparsed in two passes. For numeric fields, every string is prefixed with a marker, because "12"
and 12 are identical when read as strings. For text fields, every number is quoted to preserve its original format.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping, Sequence

from supplyweave.sources.feeds import Field

STRING_MARKER = "~"

# Randomized so that producers cannot predict it and it cannot collide with message content.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_SENTINEL_FIELD = Field(_SENTINEL, "text")

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+")'
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)([\d-][\d.eE+-]*+)'
_RESERIALIZED_PATTERN = r'^(?:[\[{"]|-?\d++\.\d|0\z)'
_NUMBER_TYPES = {"integer": "INT", "number": "DOUBLE"}


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_json_object(text: str) -> str:
    """Check whether ``text`` is exactly one JSON object. The result is never null."""
    is_valid = f"probe.fault IS NULL AND {_extract_single_value('probe')} IS NOT NULL"
    return let("probe", _parse_with_sentinel(text, ()), is_valid)


def parse_object(text: str, fields: Sequence[Field]) -> str:
    """Parse ``text`` into a struct of ``fields``, or null if it is not a JSON object.

    A missing or unparseable field is null without affecting the others. Duplicate keys take the last value. Dates
    and timestamps remain strings. An array with non-object elements is null; use ``parse_mixed_array`` to read it.
    """
    fallback = _parse_two_pass(
        _quote_numbers(text), mark_strings(text), [*fields, _SENTINEL_FIELD]
    )
    case_expr = (
        f"CASE WHEN typed.fault IS NULL AND ({_may_be_reserialized('sole', fields, text)}) IS NOT TRUE THEN sole "
        f"WHEN {is_json_object(text)} THEN {fallback} END"
    )
    return let(
        "typed",
        _parse_with_sentinel(text, fields),
        let("sole", _extract_single_value("typed"), case_expr),
    )


def parse_mixed_array(text: str, parent: Field, field: Field) -> str:
    """Parse the array ``field`` of the object ``parent`` in valid JSON. Non-object elements have null fields."""
    marked = get_array_elements(
        get_member(
            members(get_member(members(mark_strings(text), [parent]), parent), [field]),
            field,
        )
    )
    schema = f"{parent.name} STRUCT<{field.name}: ARRAY<STRING>>"
    quoted = f"from_json({_quote_numbers(text)}, '{schema}').{parent.name}.{field.name}"
    element_expr = _parse_two_pass("wrapped_element", "marked_element", field.fields)
    return (
        f"zip_with({quoted}, {marked}, "
        f"(wrapped_element, marked_element) -> IF(startswith(marked_element, '{{'), {element_expr}, NULL))"
    )


def mark_strings(text: str) -> str:
    """Prefix every key and string value in valid JSON with ``STRING_MARKER``."""
    return f"""regexp_replace({text}, r'"{_STRING_BODY}', '"{STRING_MARKER}$1')"""


def members(marked: str, fields: Sequence[Field]) -> str:
    """Parse a marked JSON object into a struct holding each field's marked text; see ``get_member``."""
    schema = ", ".join(f"`{STRING_MARKER}{field.name}` STRING" for field in fields)
    return f"from_json({marked}, '{schema}')"


def get_member(struct: str, field: Field) -> str:
    """Return a field's marked text from the result of ``members``, or null if it is missing or JSON null."""
    return f"{struct}.`{STRING_MARKER}{field.name}`"


def get_array_elements(marked: str) -> str:
    """Return the marked text of each element of a marked JSON array, or null if the value is not an array."""
    return f"from_json({marked}, 'ARRAY<STRING>')"


def _parse_with_sentinel(text: str, fields: Sequence[Field]) -> str:
    """Parse ``text`` as the first element of an array that ends with a sentinel; see ``_extract_single_value``."""
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":""}}]}}')"""
    element_type = _struct_type([*fields, _SENTINEL_FIELD], _NUMBER_TYPES)
    return f"from_json({wrapped}, '{_SENTINEL} ARRAY<{element_type}>, fault STRING', {_OPTIONS})"


def _extract_single_value(parsed: str) -> str:
    """Return the first element if the sentinel is the second, otherwise null.

    The sentinel is second only if the input was exactly one value, with no truncation or trailing content.
    """
    return f"IF(get({parsed}.{_SENTINEL}, 1).{_SENTINEL} IS NULL, NULL, get({parsed}.{_SENTINEL}, 0))"


def _may_be_reserialized(struct: str, fields: Sequence[Field], text: str) -> str:
    """Check whether any text field may have come from an object, an array or a number other than a plain integer.

    If a field's allowed values look numeric, the raw message is checked to see whether the field is quoted. Values
    that start with a letter, the common case, are ruled out by comparisons alone, without a regex match.
    """
    conditions = ["false"]
    for path, field, in_array in _iter_text_fields(struct, fields):
        if any(allowed[:1].isdigit() for allowed in field.allowed):
            quote_checks = (
                f"""contains({text}, '"{field.name}":{space}"')"""
                for space in (" ", "")
            )
            conditions.append(
                f"NOT ({' OR '.join(quote_checks)}) AND {path} IS NOT NULL"
            )
        elif in_array:
            all_start_upper = f"array_min({path}) >= 'A' AND array_max({path}) < '['"
            conditions.append(
                f"NOT ({all_start_upper}) AND exists({path}, listed -> listed RLIKE r'{_RESERIALIZED_PATTERN}')"
            )
        else:
            starts_with_letter = (
                f"IF({path} < '[', {path} >= 'A', {path} >= 'a' AND {path} < '{{')"
            )
            conditions.append(
                f"IF({starts_with_letter}, false, {path} RLIKE r'{_RESERIALIZED_PATTERN}')"
            )
    return " OR ".join(conditions)


def _iter_text_fields(
    root: str, fields: Sequence[Field], in_array: bool = False
) -> Iterator[tuple[str, Field, bool]]:
    for field in fields:
        path = f"{root}.{field.name}"
        if field.kind == "text":
            yield path, field, in_array
        yield from _iter_text_fields(
            path, field.fields, in_array or field.kind == "list"
        )


def _quote_numbers(text: str) -> str:
    """Convert every number in valid JSON to a string prefixed with the sentinel."""
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER}', '$1"{_SENTINEL}$2"')"""


def _parse_two_pass(quoted: str, marked: str, fields: Sequence[Field]) -> str:
    """Build a struct, reading text fields from the number-quoted JSON and numeric fields from the marked JSON."""
    text_struct = f"from_json({quoted}, '{_struct_type(fields, {})}')"
    number_struct = f"from_json({marked}, '{_struct_type(fields, {}, STRING_MARKER)}')"
    return let(
        "texts",
        text_struct,
        let("numbers", number_struct, _merge_structs("texts", "numbers", fields)),
    )


def _merge_structs(
    text_struct: str, number_struct: str, fields: Sequence[Field]
) -> str:
    def merge_field(field: Field) -> str:
        text = f"{text_struct}.{field.name}"
        number = get_member(number_struct, field)
        if field.kind == "object":
            return _merge_structs(text, number, field.fields)
        if field.kind == "list":
            params = f"{field.name}_texts", f"{field.name}_numbers"
            return f"zip_with({text}, {number}, ({', '.join(params)}) -> {_merge_structs(*params, field.fields)})"
        if field.kind in _NUMBER_TYPES:
            return f"try_cast({number} AS {_NUMBER_TYPES[field.kind]})"
        return f"""regexp_replace({text}, '"?{_SENTINEL}([^"]*)"?', '$1')"""

    return f"struct({', '.join(f'{merge_field(field)} AS {field.name}' for field in fields)})"


def _struct_type(
    fields: Sequence[Field], scalar_types: Mapping[str, str], prefix: str = ""
) -> str:
    def get_sql_type(field: Field) -> str:
        if not field.fields:
            return scalar_types.get(field.kind, "STRING")
        nested_type = _struct_type(field.fields, scalar_types, prefix)
        return f"ARRAY<{nested_type}>" if field.kind == "list" else nested_type

    return (
        "STRUCT<"
        + ", ".join(
            f"`{prefix}{field.name}`: {get_sql_type(field)}" for field in fields
        )
        + ">"
    )
