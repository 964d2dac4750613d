"""Parse JSON messages into rows and serialize rows to JSON.

Every ``read_*`` function keeps all messages with their payloads and adds the typed fields, ``reason`` and ``field``.
``validation.accepted`` and ``validation.refused`` then split the result, so no message is silently dropped. The reasons
are ``malformed`` (not exactly one JSON object), ``missing`` (absent or null) and ``bad_value`` (anything else).
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cardwarden.functions.clock import (
    FIRST_MILLISECOND,
    LAST_MILLISECOND,
    truncate_to_timestamp,
)
from cardwarden.functions.columns import extend, first_match
from cardwarden.functions.numbers import is_finite, fits_after_truncation
from cardwarden.functions.strict_json import IDENTIFIER, TEXT, parse_json_objects
from cardwarden.operators.validation import accepted, reject_where, is_sound
from cardwarden.plans.sizes import ensure_parallelism
from cardwarden.schemas import (
    EVENT_SCHEMA,
    EVIDENCE_SCHEMA,
    INGESTED_TRANSACTION_SCHEMA,
    PROCESSED_EVENT_SCHEMA,
    MAX_STRING_LENGTHS,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
    Schema,
)

_EVENT_STRUCT = f"struct({', '.join(EVENT_SCHEMA)})"
_VERDICT_STRING_FIELDS = ("anomaly_name", "anomaly")
_ERROR_COLUMNS = ("reason", "field")
_ECHO_PREFIX = ',"event":'


def read_card_messages(messages: DataFrame) -> DataFrame:
    """Parse messages for the detector, which requires all seven fields to be unquoted, finite and storable numbers."""
    parsed = _with_error_columns(
        parse_json_objects(ensure_parallelism(messages), EVENT_SCHEMA),
        _invalid_field_conditions(EVENT_SCHEMA),
        required=EVENT_SCHEMA,
    )
    return parsed.select(*messages.columns, *EVENT_SCHEMA, *_ERROR_COLUMNS)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Return valid card messages as unrounded transactions, adding the terminal's timestamp as ``event_time``."""
    event_time_expr = f"{truncate_to_timestamp('transaction_time')} AS event_time"
    return accepted(read_card_messages(messages)).selectExpr(
        *TRANSACTION_SCHEMA, event_time_expr
    )


def read_verdict_messages(messages: DataFrame, with_evidence: bool = True) -> DataFrame:
    """Parse published verdicts. Label and flag may be any string; invalid evidence becomes null and is not an error.

    Spark cannot prune the fields that the JSON parser reads, so pass ``with_evidence=False`` to skip unneeded parsing.
    """
    evidence_schema = EVIDENCE_SCHEMA if with_evidence else {}
    parsed = parse_json_objects(
        ensure_parallelism(messages),
        {
            **dict.fromkeys(_VERDICT_STRING_FIELDS, TEXT),
            "event": EVENT_SCHEMA,
            **evidence_schema,
        },
    )
    evidence_exprs = [
        f"IF({_is_usable_evidence(name, data_type)}, {name}, NULL) AS {name}"
        for name, data_type in evidence_schema.items()
    ]
    required = (*_VERDICT_STRING_FIELDS, *EVENT_SCHEMA)
    return _with_error_columns(
        parsed, _invalid_field_conditions(required), required
    ).selectExpr(*messages.columns, *required, *evidence_exprs, *_ERROR_COLUMNS)


def read_storable_verdicts(messages: DataFrame) -> DataFrame:
    """Parse verdict messages for the history table, skipping evidence and rejecting any flag but exactly Y or N."""
    verdicts = read_verdict_messages(messages, with_evidence=False)
    return reject_where(verdicts, "anomaly NOT IN ('Y', 'N')", "anomaly", "bad_value")


def decode_verdicts(messages: DataFrame, with_evidence: bool = True) -> DataFrame:
    """Return the valid verdicts as flat rows of label, flag, transaction and evidence."""
    columns = [
        name for name in VERDICT_SCHEMA if with_evidence or name not in EVIDENCE_SCHEMA
    ]
    return accepted(read_verdict_messages(messages, with_evidence)).select(*columns)


def decode_alerts(messages: DataFrame, with_evidence: bool = True) -> DataFrame:
    """Return valid verdicts flagged exactly Y, prefiltering on its two JSON encodings to avoid parsing the rest."""
    payload = messages["payload"]
    candidates = messages.filter(
        payload.contains('"Y"') | payload.contains(r'"\u0059"')
    )
    return decode_verdicts(candidates, with_evidence).filter("anomaly = 'Y'")


def read_ingested_transactions(messages: DataFrame) -> DataFrame:
    """Parse card messages for ingestion, which requires only the two ids and reads them as strings."""
    return _read_with_schema(messages, INGESTED_TRANSACTION_SCHEMA)


def read_counter_messages(messages: DataFrame) -> DataFrame:
    """Parse the counter probe's messages. Both fields are optional."""
    return _read_with_schema(messages, PROCESSED_EVENT_SCHEMA)


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Add ``payload``, the seven event fields as a JSON object. Doubles keep their full precision."""
    return extend(ensure_parallelism(transactions), payload=f"to_json({_EVENT_STRUCT})")


def encode_verdicts(verdicts: DataFrame) -> DataFrame:
    """Add ``payload``, a JSON object with the label, flag, nested event and non-null evidence."""
    message_struct = f"struct(anomaly_name, anomaly, {_EVENT_STRUCT} AS event, {', '.join(EVIDENCE_SCHEMA)})"
    return extend(
        verdicts, payload=f"to_json({message_struct}, map('ignoreNullFields', 'true'))"
    )


def echo_verdicts(verdicts: DataFrame) -> DataFrame:
    """Like ``encode_verdicts``, but copy the event verbatim from the raw JSON in ``as_sent``, as the last field."""
    verdict_json = f"to_json(struct(anomaly_name, anomaly, {', '.join(EVIDENCE_SCHEMA)}), map('ignoreNullFields', 'true'))"
    return extend(
        verdicts,
        payload=f"concat(trim(TRAILING '}}' FROM {verdict_json}), '{_ECHO_PREFIX}', as_sent, '}}')",
    )


def decode_echoes(messages: DataFrame, *string_keys: str) -> DataFrame:
    """Parse ``echo_verdicts`` output into ``seq``, the label, the raw ``event`` and its sorted ``extra_keys``.

    Each of the ``string_keys`` becomes a column, which is null unless the event has a JSON string under that key.
    """
    event_start = f"instr(payload, '{_ECHO_PREFIX}') + {len(_ECHO_PREFIX)}"
    events = messages.selectExpr(
        "seq",
        f"get_json_object(substring_index(payload, '{_ECHO_PREFIX}', 1) || '}}', '$.anomaly_name') AS anomaly_name",
        f"substring(payload, {event_start}, length(payload) - ({event_start})) AS payload",
    )
    keys_expr = "map_keys(from_json(payload, 'map<string, string>'))"
    extra_keys_expr = f"sort_array(array_except({keys_expr}, array({', '.join(map(repr, EVENT_SCHEMA))}))) AS extra_keys"
    parsed = (
        parse_json_objects(events, dict.fromkeys(string_keys, TEXT))
        if string_keys
        else events
    )
    return parsed.selectExpr(
        "seq", "anomaly_name", "payload AS event", extra_keys_expr, *string_keys
    )


def _read_with_schema(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse messages and cast them to ``schema``. String columns are required ids; the others are optional numbers."""
    id_columns = [name for name, data_type in schema.items() if data_type == "string"]
    value_exprs, invalid_conditions = [], {}
    for name, data_type in schema.items():
        in_range = _fits_column(name, data_type)
        cast_expr = (
            truncate_to_timestamp(name)
            if data_type == "timestamp"
            else f"CAST({name} AS {data_type})"
        )
        value_exprs.append(f"IF({in_range}, {cast_expr}, NULL) AS {name}")
        null_is_invalid = (
            "true" if name in id_columns else f"array_contains(mistyped, '{name}')"
        )
        invalid_conditions[name] = (
            f"IF({name} IS NULL, {null_is_invalid}, NOT ({in_range}))"
        )
    parsed = parse_json_objects(
        ensure_parallelism(messages),
        {name: IDENTIFIER if name in id_columns else "double" for name in schema},
    )
    return _with_error_columns(
        parsed, invalid_conditions, required=id_columns
    ).selectExpr(*messages.columns, *value_exprs, *_ERROR_COLUMNS)


def _fits_column(name: str, data_type: str) -> str:
    """Return a SQL predicate that checks a field fits its column's type. Integer types truncate toward zero."""
    if data_type == "string":
        return f"length({name}) <= {MAX_STRING_LENGTHS[name]}"
    if data_type == "timestamp":
        return fits_after_truncation(name, FIRST_MILLISECOND, LAST_MILLISECOND)
    return (
        fits_after_truncation(name, -(2**31), 2**31 - 1)
        if data_type == "int"
        else is_sound(name)
    )


def _is_usable_evidence(name: str, data_type: str) -> str:
    if data_type != "array<double>":
        return is_finite(name) if data_type == "double" else "true"
    # Nulls sort first and NaN last, so checking the smallest and largest elements validates the whole array.
    return f"size({name}) = 0 OR {is_finite(f'sort_array({name})[0]')} AND {is_finite(f'array_max({name})')}"


def _invalid_field_conditions(fields: Iterable[str]) -> dict[str, str]:
    return {field: f"{is_sound(field)} IS NOT TRUE" for field in fields}


def _with_error_columns(
    parsed: DataFrame, invalid_conditions: dict[str, str], required: Iterable[str]
) -> DataFrame:
    """Add ``field`` (the first invalid field) and ``reason`` to the output of ``parse_json_objects``."""
    validated = extend(
        parsed, field=f"IF(well_formed, {first_match(invalid_conditions)}, NULL)"
    )
    is_missing = "false"
    if null_conditions := {name: f"{name} IS NULL" for name in required}:
        is_missing = f"field = {first_match(null_conditions)} AND NOT array_contains(mistyped, field)"
    field_reason = f"IF({is_missing}, 'missing', 'bad_value')"
    reason = f"CASE WHEN NOT well_formed THEN 'malformed' WHEN field IS NULL THEN NULL ELSE {field_reason} END"
    return extend(validated, reason=reason)
