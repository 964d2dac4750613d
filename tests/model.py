"""Brute-force reference detector in pure Python. Uses exact fractions and rebuilds each profile from the full history."""

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.schemas import EVENT_SCHEMA, STORED_DECIMALS

LOCATION_COLUMNS = ("location_1", "location_2")
RULE_PRIORITY = "limit_change close_to_limit freq limit micro card_copy rounded identical geo value".split()


class Profile(NamedTuple):
    n_normal: int
    avg_amount: float
    avg_loc1: float
    avg_loc2: float
    avg_time: float
    last_limit: float


class ReplayResult(NamedTuple):
    labels: dict[int, str]
    windows: list[tuple]
    history: list[dict]


def to_history_row(row: dict, flag: str | None) -> dict:
    history_row = {field: row[field] for field in EVENT_SCHEMA}
    for field, (_, scale) in STORED_DECIMALS.items():
        if row[field] is not None:
            history_row[field] = (
                Decimal(repr(row[field])).quantize(
                    Decimal(1).scaleb(-scale), ROUND_HALF_UP
                )
                + 0
            )
    return {**history_row, "anomaly_flag": flag}


def is_valid_value(field: str, value) -> bool:
    if field not in STORED_DECIMALS:
        bound = 2**31 if field == "card_limit" else 2**63
        return type(value) is int and -bound <= value < bound
    if type(value) not in (int, float) or not abs(value) < 1e15:
        return False
    precision, scale = STORED_DECIMALS[field]
    rounded = Decimal(repr(float(value))).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP
    )
    return abs(rounded) < 10 ** (precision - scale)


def filter_valid_rows(rows: list[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if all(is_valid_value(field, row.get(field)) for field in EVENT_SCHEMA)
    ]


def parse_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_validation_error(payload: str | None) -> tuple[str | None, str | None]:
    """Return the (reason, field) of a card message's first validation error, or (None, None) if it is valid."""
    if (event := parse_object(payload)) is None:
        return "malformed", None
    for field in EVENT_SCHEMA:
        if not is_valid_value(field, event.get(field)):
            return "missing" if event.get(field) is None else "bad_value", field
    return None, None


def decode(messages: list[dict]) -> list[dict]:
    return filter_valid_rows(
        [
            {**(parse_object(message["payload"]) or {}), **message}
            for message in messages
        ]
    )


def mean(values) -> float:
    non_null = [value for value in values if value is not None]
    return float(Fraction(sum(non_null)) / len(non_null)) if non_null else 0.0


def compute_profile(history: list[dict]) -> Profile:
    normal_rows = [row for row in history if row["anomaly_flag"] == "N"]
    times = sorted(
        row["transaction_time"]
        for row in normal_rows
        if row["transaction_time"] is not None
    )
    sort_fields = ("transaction_time", "card_limit")
    sort_keys = [
        [-math.inf if row[field] is None else row[field] for field in sort_fields]
        for row in normal_rows
    ]
    last_limit = max(sort_keys, default=[0, 0])[1]
    means = [
        mean(row[field] for row in normal_rows)
        for field in ("amount", *LOCATION_COLUMNS)
    ]
    mean_gap = mean(later - earlier for earlier, later in pairwise(times))
    return Profile(
        len(normal_rows),
        *means,
        mean_gap,
        0.0 if last_limit == -math.inf else float(last_limit),
    )


def compute_labels(
    window: list[dict], profile: Profile, thresholds: Thresholds
) -> list[str]:
    amount_counts = Counter(row["amount"] for row in window)
    location_deltas = [
        current[axis] - previous[axis]
        for previous, current in pairwise(window)
        for axis in LOCATION_COLUMNS
    ]
    mean_gap = (window[-1]["transaction_time"] - window[0]["transaction_time"]) / max(
        len(window) - 1, 1
    )
    avg_location = (profile.avg_loc1, profile.avg_loc2)

    def get_triggered_rules(row: dict) -> set[str]:
        amount, limit = row["amount"], row["card_limit"]
        rule_results = {
            "limit_change": 0 != profile.last_limit < limit
            and thresholds.raised_limit_share * limit < amount < limit,
            "close_to_limit": len(window) >= thresholds.quick_run_rows
            and mean_gap < thresholds.quick_gap_share * profile.avg_time
            and thresholds.near_limit_share * limit < amount < limit,
            "freq": len(window) >= thresholds.freq_rows,
            "limit": amount > limit,
            "micro": sum(
                n
                for value, n in amount_counts.items()
                if value <= thresholds.micro_amount
            )
            >= thresholds.micro_rows,
            "card_copy": any(
                (abs(delta) if thresholds.jumps_any_direction else delta)
                > thresholds.jump_degrees
                for delta in location_deltas
            ),
            "rounded": sum(
                n
                for value, n in amount_counts.items()
                if not value % thresholds.round_amount
            )
            >= thresholds.rounded_rows,
            "identical": amount_counts[amount] >= thresholds.identical_rows,
            "geo": all(avg_location)
            and any(
                abs(row[axis] - avg) > thresholds.geo_degrees
                for axis, avg in zip(LOCATION_COLUMNS, avg_location)
            ),
            "value": amount > thresholds.value_multiple * profile.avg_amount > 0,
        }
        return {name for name, triggered in rule_results.items() if triggered}

    triggered_rules = (
        accumulate(map(get_triggered_rules, window), set.union)
        if thresholds.sticky
        else map(get_triggered_rules, window)
    )
    return [
        f"{min(names, key=RULE_PRIORITY.index)}_anomaly_flag" if names else "none"
        for names in triggered_rules
    ]


def get_window_key(row: dict) -> tuple:
    arrived_at = row["arrived_at"]
    return row["card_id"], arrived_at.replace(
        second=arrived_at.second // 10 * 10, microsecond=0
    )


def replay(
    transactions: list[dict],
    history: list[dict],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> ReplayResult:
    history_by_card = defaultdict(list)
    windows = defaultdict(list)
    for row in history:
        history_by_card[row["card_id"]].append(row)
    for row in sorted(transactions, key=lambda row: row["seq"]):
        windows[get_window_key(row)].append(row)

    result = ReplayResult({}, [], list(history))
    for (card_id, start), window in sorted(windows.items()):
        profile = compute_profile(history_by_card[card_id])
        labels = compute_labels(window, profile, thresholds)
        new_rows = [
            to_history_row(row, "N" if label == "none" else "Y")
            for row, label in zip(window, labels)
        ]
        history_by_card[card_id] += new_rows
        result.history.extend(new_rows)
        result.labels.update(zip((row["seq"] for row in window), labels))
        result.windows.append(
            (card_id, start, len(window), labels.count("none"), *profile)
        )
    return result
