"""Strict JSON object parsing built on ``from_json``.

``from_json`` ignores trailing content after the first object and cannot distinguish a type mismatch from a missing
field or malformed JSON. Each payload is therefore parsed with its declared types first (the fast path), and only
ambiguous payloads are parsed again as variants, which preserve each value's JSON type.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from cardwarden.functions.columns import all_matches, struct_of

# Maps field names to "bigint", "int", "double", "array<double>", TEXT, IDENTIFIER, or the schema of a nested object.
JsonSchema = dict[str, "str | Layout"]

# A JSON string.
TEXT = "text"
# A JSON string (kept as is) or a JSON integer (read as a string of its digits).
IDENTIFIER = "identifier"

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '_unread')"
)
_INTEGER_PATTERN = r"^-?[0-9]+\z"
# Matches any non-string JSON value that has been coerced to a string.
_NON_STRING_PATTERN = r'^([\[{"]|(true|false|NaN|-?Infinity|[-+.0-9eE]+)\z)'
_NUMERIC_TYPE_PATTERN = r"(BIGINT|DOUBLE|DECIMAL\([0-9,]+\))"
_VARIANT_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "double": _NUMERIC_TYPE_PATTERN,
    "array<double>": f"ARRAY<({_NUMERIC_TYPE_PATTERN}|VOID)>",
}
_PAYLOAD_SENTINEL = "string(xxhash64(payload))"


def parse_json_objects(messages: DataFrame, schema: JsonSchema) -> DataFrame:
    """Parse the ``payload`` column without dropping any rows.

    Adds ``well_formed``, true if the payload is exactly one JSON object; one column per leaf field, which is null
    unless the value has the declared JSON type; and ``mistyped``, the names of the fields with a type mismatch.
    Keys are case-sensitive, and the last value is used for duplicate keys.
    """
    fast_parse = (
        f"from_json(payload, '{_schema(schema)}, _unread string', {_JSON_OPTIONS})"
    )
    fast_result = struct_of(
        well_formed="true",
        **{name: path for name, path, _ in _iter_leaf_fields(schema, "plain")},
        mistyped="array()",
    )
    result_expr = f"IF({_is_fast_parse_conclusive(schema)}, {fast_result}, {_parse_with_sentinels(schema)})"
    # The lambda binds the parsed payload to a name, and the generator stops downstream filters from re-parsing it.
    return messages.selectExpr(
        "*", f"inline(transform(array({fast_parse}), plain -> {result_expr}))"
    )


def _iter_leaf_fields(
    schema: JsonSchema, parent_path: str
) -> Iterator[tuple[str, str, str]]:
    """Yield the name, SQL path under ``parent_path``, and type of each leaf field."""
    for name, field_type in schema.items():
        path = f"{parent_path}.{name}"
        yield from (
            _iter_leaf_fields(field_type, path)
            if isinstance(field_type, dict)
            else [(name, path, field_type)]
        )


def _schema(schema: JsonSchema, as_variants: bool = False) -> str:
    def to_sql_type(field_type: "str | Layout") -> str:
        if isinstance(field_type, dict):
            return f"struct<{_schema(field_type, as_variants)}>"
        if as_variants:
            return "variant"
        return "string" if field_type in (TEXT, IDENTIFIER) else field_type

    return ", ".join(
        f"{name} {to_sql_type(field_type)}" for name, field_type in schema.items()
    )


def _is_fast_parse_conclusive(schema: JsonSchema) -> str:
    """Build the fast-path predicate: no parse errors, no ambiguous strings and no content after the closing brace."""
    nested_checks = [
        f"plain.{name} IS NOT NULL"
        for name, field_type in schema.items()
        if isinstance(field_type, dict)
    ]
    closing_brace_offset = (
        f"octet_length(substring_index(payload, '}}', {1 + len(nested_checks)}))"
    )
    conditions = [
        "plain._unread IS NULL",
        *nested_checks,
        rf"string(substring(binary(payload), {closing_brace_offset} + 1)) IN ('}}', '}}\n', '}}\r\n')",
    ]
    for _, path, field_type in _iter_leaf_fields(schema, "plain"):
        is_string = f"{path} IS NULL OR {path} NOT RLIKE r'{_NON_STRING_PATTERN}'"
        if field_type == TEXT:
            conditions.append(f"({is_string})")
        elif field_type == IDENTIFIER:
            conditions.append(f"({path} RLIKE r'{_INTEGER_PATTERN}' OR {is_string})")
    return " AND ".join(conditions)


def _parse_with_sentinels(schema: JsonSchema) -> str:
    """Build SQL that parses the payload between two sentinel array elements to detect trailing content.

    The sentinels contain the payload's hash, so the payload cannot forge them.
    """
    sentinel = f"""'{{"_guard":', {_PAYLOAD_SENTINEL}, '}}'"""
    framed_payload = (
        f"""concat('{{"parts":[', {sentinel}, ',', payload, ',', {sentinel}, ']}}')"""
    )
    frame_schema = f"parts array<struct<{_schema(schema, as_variants=True)}, _guard string>>, _unread string"
    is_well_formed = (
        "frame._unread IS NULL AND size(frame.parts) = 3"
        f" AND get(frame.parts, 0)._guard = {_PAYLOAD_SENTINEL} AND get(frame.parts, 2)._guard = {_PAYLOAD_SENTINEL}"
    )
    parsed_frames = (
        f"array(from_json({framed_payload}, '{frame_schema}', {_JSON_OPTIONS}))"
    )
    parsed_objects = f"transform({parsed_frames}, frame -> IF({is_well_formed}, frame.parts[1], NULL))"

    field_exprs, mismatch_conditions = {}, {}
    for name, variant, field_type in _iter_leaf_fields(schema, "found"):
        field_exprs[name] = _cast_variant(name, variant, field_type)
        mismatch_conditions[name] = (
            f"{variant} IS NOT NULL AND NOT is_variant_null({variant}) AND {field_exprs[name]} IS NULL"
        )
    result_expr = struct_of(
        well_formed="found IS NOT NULL",
        **field_exprs,
        mistyped=all_matches(mismatch_conditions),
    )
    return f"transform({parsed_objects}, found -> {result_expr})[0]"


def _cast_variant(name: str, variant: str, field_type: str) -> str:
    """Build SQL that casts a variant to ``field_type``, returning null if its JSON type does not match."""
    json_type = f"schema_of_variant({variant})"
    if field_type == TEXT:
        return f"IF({json_type} = 'STRING', string({variant}), NULL)"
    if field_type == IDENTIFIER:
        # Variants do not distinguish integers wider than 64 bits from fractions, so read the digits from the payload.
        raw_value = f"from_json(payload, '{name} string', {_JSON_OPTIONS}).{name}"
        return f"IF({json_type} = 'STRING', string({variant}), regexp_substr({raw_value}, r'{_INTEGER_PATTERN}'))"
    return f"IF({json_type} RLIKE r'^{_VARIANT_TYPES[field_type]}$', try_cast({variant} AS {field_type}), NULL)"
