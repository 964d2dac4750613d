"""Synthetic test dataset, including malformed messages. Values are drawn from short lists to make ties common.

The data is skewed: one card has about half of all rows, mostly in one window. Arrival times are not ordered by ``seq``.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cardwarden.operators.rules import EVIDENCE_BY_LABEL
from cardwarden.schemas import EVENT_SCHEMA, EVIDENCE_SCHEMA
from cardwarden.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_card_message,
    extract_event,
    make_history_row,
    make_payment,
    make_verdict_message,
)

HOT_CARD = 7
CARD_IDS = [-3, 0, 1, 2, 4, 5, 6, HOT_CARD, 9, 2**40 + 1, 2**63 - 1]
AMOUNTS = [
    0.0,
    -0.0,
    -100.0,
    0.5,
    1.0,
    1.005,
    20.01,
    99.7,
    100.0,
    250.0,
    300.0,
    500.0,
    1499.0,
    1500.0,
    1501.0,
    2850.0,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "17",
    "null",
    "[1, 2]",
    "{}",
    '{"card_id": 1',
    "{'card_id': 1}",
    "no route to host",
]
SECONDS_PER_DAY = 86_400


def write_dataset(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    archive = _generate_transactions(rng)
    published = _generate_transactions(rng)
    return {
        "card_transactions": [
            *archive,
            make_payment(1600, card_id=300, card_limit=3000, amount=2850.0),
        ],
        "card_messages": _add_malformed_messages(
            [make_card_message(row) for row in _generate_transactions(rng)]
        ),
        "transaction_history": [
            *_history(rng, published),
            make_history_row(card_id=300),
        ],
        "verdict_messages": _add_malformed_messages(
            [_generate_verdict_message(rng, row) for row in published]
        ),
        "counter_messages": _add_malformed_messages(_generate_counter_messages(rng)),
        "fraud_reviews": _reviews(rng, archive),
        "cards": [
            {
                "card_id": card_id,
                "user_id": card_id % 3,
                "base_amount": card_id % 5 * 20 or None,
                "card_limit": card_id % 4 * 1000 or None,
            }
            for card_id in [*CARD_IDS[1:], 99]
        ],
        "card_holders": [
            {"user_id": user_id, "base_location_1": 50.0, "base_location_2": longitude}
            for user_id, longitude in [(0, None), (1, 20.0), (8, 20.0)]
        ],
        "anomaly_labels": [
            {"anomaly_name": name, "display_name": name.title(), "colour": "red"}
            for name in EVIDENCE_BY_LABEL
        ],
    }


def _generate_transactions(rng: Random) -> list[dict]:
    start_offsets = [
        0,
        10,
        20,
        60,
        70,
        1800,
        3610,
        SECONDS_PER_DAY - 10,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 7 * 3600,
        2 * SECONDS_PER_DAY,
    ]
    bursts = [
        (
            rng.choice(CARD_IDS),
            rng.choice(start_offsets),
            rng.choice([1, 1, 2, 3, 4, 5]),
        )
        for _ in range(110)
    ]
    bursts += [
        (HOT_CARD, 100 + 10 * step, rng.choice([1, 2, 9, 10])) for step in range(12)
    ] + [(HOT_CARD, 30, 170)]
    rows = []
    for card_id, start, size in bursts:
        repeated_amount = rng.choice(AMOUNTS)
        for _ in range(size):
            row = make_payment(
                0,
                start + rng.choice([0, 0, 1, 5, 9.999999]),
                card_id=card_id,
                user_id=card_id % 3,
            )
            other_amounts = [rng.choice(AMOUNTS), round(rng.uniform(5, 200), 3)]
            row["amount"] = rng.choice(
                [repeated_amount, repeated_amount, *other_amounts]
            )
            _inject_edge_cases(rng, row)
            rows.append(row)
    for row, seq in zip(rows, rng.sample(range(-500, 1500), len(rows))):
        row["seq"] = seq
    return rows


def _inject_edge_cases(rng: Random, row: dict) -> None:
    edge_case_values = {
        "location_1": [52.0, 52.5, 54.0, -0.5, 999.0],
        "location_2": [16.0, 23.0, 179.9, -179.9],
        "card_limit": [3000, 3000, 0, -5],
        "transaction_time": [0.0, -1.5, row["transaction_time"] - 60_000.25],
        "user_id": [1],
    }
    for field, values in edge_case_values.items():
        if rng.random() < 0.07:
            row[field] = rng.choice(values)
    if rng.random() < 0.02:
        row["location_1"] = row["location_2"] = 0.0
    if rng.random() < 0.04:
        field = rng.choice(list(EVENT_SCHEMA))
        row[field] = (
            rng.choice([None, math.nan, -math.inf, 1e13])
            if EVENT_SCHEMA[field] == "double"
            else None
        )


def _history(rng: Random, published: list[dict]) -> list[dict]:
    rows = []
    for _ in range(300):
        card_id = rng.choice([HOT_CARD, rng.choice(CARD_IDS[2:])])
        flag = rng.choice(["N"] * 8 + ["Y", "Y", "n", "", None])
        amount = rng.choice(
            [20.0, 35.5, 60.25, 80.0, 100.0] * 6 + [-10.0, 0.0, 700.0, 9000.0]
        )
        row = make_history_row(
            -rng.randrange(40) * SECONDS_PER_DAY / 2,
            flag,
            card_id=card_id,
            user_id=card_id % 3,
            amount=amount,
        )
        if rng.random() < 0.15:
            row[rng.choice(list(EVENT_SCHEMA)[2:])] = None
        rows += [row] * rng.choice([1, 1, 1, 2])
    # Add a chain of cards, each sharing a location with the next, and a card that is persistently flagged.
    for edge in range(24):
        location = {"location_1": -3 + edge / 4, "location_2": -1 + edge // 3 / 2}
        rows += [
            make_history_row(
                -SECONDS_PER_DAY,
                "Y",
                card_id=100 + (edge + endpoint) * 7 % 25,
                **location,
            )
            for endpoint in (0, 1)
        ]
    rows += [
        make_history_row(
            step * 6 * 3600, "Y", card_id=HOT_CARD, location_1=10.0 + step % 2
        )
        for step in range(1, 6)
    ]
    complete_rows = [
        row
        for row in published[::5]
        if None not in extract_event(row).values() and row["card_id"] != HOT_CARD
    ]
    in_range_rows = [
        row
        for row in complete_rows
        if all(abs(row[field]) < 1e13 for field in EVENT_SCHEMA)
    ]
    return rows + [
        make_history_row(**extract_event(row), flag="Y") for row in in_range_rows
    ]


def _generate_verdict_message(rng: Random, row: dict) -> dict:
    label = rng.choice(
        [*EVIDENCE_BY_LABEL, *["none", "freq_anomaly_flag"] * 8, "all", "None"]
    )
    evidence_fields = set(EVIDENCE_BY_LABEL.get(label, ())) ^ set(
        rng.sample(list(EVIDENCE_SCHEMA), rng.choice([0, 0, 0, 1]))
    )
    values_by_type = {"double": 12.5, "bigint": 12, "array<double>": [1, 2.5]}
    evidence = {
        name: values_by_type[data_type]
        for name, data_type in EVIDENCE_SCHEMA.items()
        if name in evidence_fields
    }
    return make_verdict_message(
        row, label, rng.choice([None] * 12 + ["Y", "N", "y", " Y"]), **evidence
    )


def _generate_counter_messages(rng: Random) -> list[dict]:
    values = [rng.randrange(-20, 100) for _ in range(150)] + [
        None,
        "ping",
        7.9,
        -0.5,
        2**31 - 1,
        2**31,
    ]
    timestamps = [1.7e12 + 0.5] * 8 + [-1.5, None, 1e18]
    events = [
        {"test_data": value, "event_timestamp": rng.choice(timestamps)}
        for value in values
    ]
    return [
        {"seq": seq, "arrived_at": timestamp_at(seq), "payload": json.dumps(event)}
        for seq, event in enumerate(events)
    ]


def _reviews(rng: Random, archive: list[dict]) -> list[dict]:
    reviews = []
    for review_id in rng.sample(range(1000), 300):
        row = rng.choice(archive[::3])
        delay = rng.choice(
            [
                -1,
                0,
                0,
                90.5,
                SECONDS_PER_DAY - 1800,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 0.000001,
                3 * SECONDS_PER_DAY,
            ]
        )
        is_fraud = rng.choice([True, True, False, False, None])
        reviews.append(
            {
                "review_id": review_id,
                "seq": rng.choice([row["seq"]] * 20 + [5000]),
                "reviewed_at": row["arrived_at"]
                + (timestamp_at(delay) - timestamp_at(0)),
                "is_fraud": is_fraud,
                "fraud_kind": rng.choice(["geo", "value", None]) if is_fraud else None,
            }
        )
    return reviews


def _add_malformed_messages(messages: list[dict]) -> list[dict]:
    malformed = [
        {"seq": 2000 + i, "arrived_at": timestamp_at(7 * i), "payload": payload}
        for i, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    return messages + malformed
