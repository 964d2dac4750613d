"""Tests for strict message decoding. All payloads, including the malformed ones, are synthetic."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import pytest

from cardwarden.functions.numbers import to_unscaled_decimal
from cardwarden.jobs.intake import validate_transactions
from cardwarden.operators import messages
from cardwarden.operators.profiles import to_history_rows
from cardwarden.operators.validation import InvalidInputError, valid_transactions
from cardwarden.schemas import EVENT_SCHEMA, STORED_DECIMALS
from tests import model
from tests.builders import (
    collect_dicts,
    extract_event,
    make_df,
    make_messages_df,
    make_payment,
)

VALID_PAYLOAD = json.dumps(extract_event(make_payment(0)))
JSON_VALUES = (
    "0 -0 7 7.0 7e0 -0.0 1.5E+3 1e999 2147483647 2147483648 -2147483649 9223372036854775807 9223372036854775808 "
    '9999.9999994 9999.9999995 1e13 NaN Infinity -Infinity null true "7" "" "NaN" [7] {"a":7} 07 +7 .5 7. '
    + "9" * 60
).split()


def append_json_field(field_json: str, payload: str = VALID_PAYLOAD) -> str:
    return f"{payload[:-1]}, {field_json}}}"


def test_card_message_validation_matches_strict_parser(spark):
    rng = Random(0)
    payloads = [
        append_json_field(f'"{field}": {value}')
        for field in EVENT_SCHEMA
        for value in JSON_VALUES
    ]
    payloads += [
        f'{{"{field}": {value}, {VALID_PAYLOAD[1:]}'
        for field in ("card_id", "amount", "memo")
        for value in JSON_VALUES
    ]
    payloads += [
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            "}",
            "]",
            "]}",
            " \n",
            ',{"_guard": 1}]}',
            "\x00",
        )
    ]
    payloads += [
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("amount", "Amount"),
        f"\t{VALID_PAYLOAD}",
        "",
        " ",
        None,
    ]
    payloads += [
        VALID_PAYLOAD.replace("card_id", "card\\u005fid"),
        append_json_field(""),
        append_json_field('"memo": "}\\"\\\\ żé 💳"'),
    ]
    payloads += [
        append_json_field(f'"{key}": {value}')
        for key in ("_unread", "_guard", "parts")
        for value in ('"}"', "1")
    ]
    payloads += [
        append_json_field('"memo": {"amount": "x", "a": [1, {"b": NaN}]}'),
        append_json_field('"memo": "two\nlines"'),
    ]
    payloads += [VALID_PAYLOAD[:end] for end in range(0, len(VALID_PAYLOAD), 7)]
    for _ in range(600):
        index = rng.randrange(len(VALID_PAYLOAD))
        replacement = rng.choice(['"', "}", "{", ",", "-", "e", "9", " ", "\\", ""])
        payloads.append(
            VALID_PAYLOAD[:index] + replacement + VALID_PAYLOAD[index + 1 :]
        )

    rows = collect_dicts(messages.read_card_messages(make_messages_df(spark, payloads)))
    assert len(rows) == len(payloads)
    for row in rows:
        assert (row["reason"], row["field"]) == model.get_validation_error(
            row["payload"]
        ), row["payload"]
        if row["reason"] is None:
            assert extract_event(row) == extract_event(json.loads(row["payload"]))


def test_invalid_evidence_decodes_to_null_without_rejecting_verdict(spark):
    verdict = f'{{"anomaly_name": " Odd ", "anomaly": "y", "event": {VALID_PAYLOAD}}}'
    cases = [
        ("avg_amount", "7", 7.0),
        ("avg_amount", '"7"', None),
        ("avg_amount", "NaN", None),
        ("avg_time", "[1]", None),
        ("no_trx", "12", 12),
        ("no_trx", "12.5", None),
        ("count", "9" * 30, None),
        ("amounts_window", "[3, 1.5, 2e0]", [3, 1.5, 2]),
        ("amounts_window", "[]", []),
        ("amounts_window", "3", None),
        *(
            ("amounts_window", f"[1, {item}]", None)
            for item in ('"2"', "null", "NaN", "-Infinity", "[2]", "true")
        ),
    ]
    # The brace in the memo forces the slow parsing path, which must match the fast path.
    for base_payload in (verdict, append_json_field('"memo": "}"', verdict)):
        payloads = [
            append_json_field(f'"{key}": {raw_value}', base_payload)
            for key, raw_value, _ in cases
        ]
        rows = collect_dicts(
            messages.decode_verdicts(make_messages_df(spark, payloads)).orderBy("seq")
        )
        assert [row[key] for row, (key, *_) in zip(rows, cases)] == [
            expected for *_, expected in cases
        ]
        assert {(row["anomaly_name"], row["anomaly"]) for row in rows} == {
            (" Odd ", "y")
        }


def test_verdict_requires_string_label_string_flag_and_valid_event(spark):
    verdict = f'{{"anomaly_name": "none", "anomaly": "N", "event": {VALID_PAYLOAD}}}'
    overrides = ['"anomaly": 1', '"anomaly": null', '"anomaly_name": ["none"]']
    overrides += ['"event": null', '"event": 7', '"event": {}']
    overrides += [
        f'"event": {json.dumps(VALID_PAYLOAD)}',
        f'"event": {append_json_field('"amount": "7"')}',
    ]
    payloads = [
        verdict,
        *(append_json_field(override, verdict) for override in overrides),
        verdict + "}",
        VALID_PAYLOAD,
    ]
    assert [
        row.seq
        for row in messages.decode_verdicts(make_messages_df(spark, payloads)).collect()
    ] == [0]


def test_distinguishes_quoted_strings_from_other_json_types(spark):
    verdict = f'{{"anomaly_name": "none", "anomaly": "N", "event": {VALID_PAYLOAD}}}'
    literals = [
        "7",
        "-0",
        "1e5",
        "1e999",
        "true",
        "false",
        "NaN",
        "-Infinity",
        "[1]",
        "[]",
        "{}",
        "9" * 60,
    ]
    payloads = [
        append_json_field(f'"anomaly": {value}', verdict)
        for value in (*map(json.dumps, literals), *literals)
    ]
    decoded_df = messages.decode_verdicts(make_messages_df(spark, payloads)).orderBy(
        "seq"
    )
    assert [row.anomaly for row in decoded_df.collect()] == literals


def test_decode_alerts_matches_literal_and_escaped_uppercase_flag(spark):
    verdict = f'{{"anomaly_name": "none", "event": {VALID_PAYLOAD}}}'
    flags = [
        '"anomaly":"Y"',
        r'"anomaly": "\u0059"',
        '"anomaly": "y"',
        '"anomaly": "N", "memo": "Y"',
    ]
    alerts_df = messages.decode_alerts(
        make_messages_df(spark, [append_json_field(flag, verdict) for flag in flags])
    )
    assert sorted(row.seq for row in alerts_df.collect()) == [0, 1]


def test_ingestion_truncates_numbers_and_reads_ids_as_strings(spark):
    valid_cases = [
        ("card_id", '"tok 7"', "tok 7"),
        ("card_id", "-12", "-12"),
        ("card_id", '"7.0"', "7.0"),
        ("card_id", '"true"', "true"),
        ("card_id", '""', ""),
        ("card_id", "9" * 50, "9" * 50),
        ("amount", "99.7", 99),
        ("amount", "-2147483648.9", -(2**31)),
        ("amount", "null", None),
        ("location_1", "-0.0000005", Decimal("-0.000001")),
        ("transaction_time", "-0.9", datetime(1970, 1, 1, tzinfo=UTC)),
        (
            "transaction_time",
            "253402300799999.5",
            datetime(9999, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),
        ),
    ]
    invalid_cases = [
        ("card_id", raw_value)
        for raw_value in (
            "null",
            "7.0",
            "7e0",
            "NaN",
            "true",
            "9" * 51,
            f'"{"x" * 51}"',
        )
    ]
    invalid_cases += [
        ("amount", "2147483648"),
        ("amount", '"7"'),
        ("location_2", "1e4"),
    ]
    invalid_cases += [("transaction_time", "253402300800000")]
    payloads = [
        append_json_field(f'"{field}": {raw_value}')
        for field, raw_value, *_ in valid_cases + invalid_cases
    ]
    rows = collect_dicts(
        messages.read_ingested_transactions(make_messages_df(spark, payloads)).orderBy(
            "seq"
        )
    )
    actual = [
        (row[field], row["reason"]) for row, (field, *_) in zip(rows, valid_cases)
    ]
    assert actual == [(value, None) for *_, value in valid_cases]
    assert [row["field"] for row in rows[len(valid_cases) :]] == [
        field for field, _ in invalid_cases
    ]


def test_doubles_round_trip_and_are_rounded_from_shortest_repr(spark):
    rng = Random(1)
    near_ties = [1.005, -0.125, 2.675, 5e-324, 0.004999999999999999]
    rows = [make_payment(seq, amount=amount) for seq, amount in enumerate(near_ties)]
    for seq in range(10, 3000):
        bounds = {
            field: 10 ** rng.uniform(-8, precision - scale)
            for field, (precision, scale) in STORED_DECIMALS.items()
        }
        values = {
            field: round(rng.uniform(-bound, bound), seq % 18)
            for field, bound in bounds.items()
        }
        rows.append(make_payment(seq, **values))
    rows = model.filter_valid_rows(rows)
    encoded_df = messages.encode_transactions(make_df(spark, rows)).select(
        "seq", "arrived_at", "payload"
    )
    decoded_df = messages.decode_transactions(encoded_df).orderBy("seq")
    assert [extract_event(row) for row in collect_dicts(decoded_df)] == [
        extract_event(row) for row in rows
    ]
    expected_history = [model.to_history_row(row, "N") for row in rows]
    assert (
        collect_dicts(to_history_rows(decoded_df.selectExpr("*", "'N' AS anomaly")))
        == expected_history
    )
    unscaled_rows = decoded_df.selectExpr(
        *(
            to_unscaled_decimal(field, *decimal_spec)
            for field, decimal_spec in STORED_DECIMALS.items()
        )
    ).collect()
    assert unscaled_rows == [
        tuple(row[field] * 10**scale for field, (_, scale) in STORED_DECIMALS.items())
        for row in expected_history
    ]


def test_validation_boundary_matches_decimal_rounding_overflow(spark):
    rows = []
    for field, (precision, scale) in STORED_DECIMALS.items():
        boundary = 10 ** (precision - scale) - 0.5 / 10**scale
        boundary_values = [
            math.nextafter(boundary, direction, steps=steps)
            for direction in (0, math.inf)
            for steps in range(4)
        ]
        rows += [
            make_payment(0, **{field: sign * value})
            for value in boundary_values
            for sign in (1, -1)
        ]
    rows = [{**row, "seq": seq} for seq, row in enumerate(rows)]
    assert collect_dicts(
        valid_transactions(make_df(spark, rows)).orderBy("seq")
    ) == model.filter_valid_rows(rows)


def test_strict_mode_fails_before_anything_is_written(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="row 2: amount is not_finite"):
        validate_transactions(
            make_df(spark, [make_payment(1), make_payment(2, amount=math.nan)]),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()
    assert (
        validate_transactions(
            make_df(spark, [make_payment(1)]), str(tmp_path / "out"), strict=True
        ).accepted.count()
        == 1
    )
