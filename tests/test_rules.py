"""Single-window tests with hand-computed labels, covering every threshold and each adjacent pair of rule priorities."""

import json

import pytest

from cardwarden.config import Thresholds, Windowing
from cardwarden.operators.messages import encode_verdicts
from cardwarden.operators.scoring import get_flagged_rows, score
from cardwarden.operators.windows import CardWindows
from cardwarden.schemas import PROFILE_SCHEMA
from tests.builders import START_MS, collect_dicts, extract_event, make_df, make_payment

WARM_PROFILE = {
    "n_normal": 9,
    "avg_amount": 100.0,
    "avg_loc1": 50.0,
    "avg_loc2": 20.0,
    "avg_time": 7500.0,
    "last_limit": 1500.0,
}
EQUATOR_PROFILE = {**WARM_PROFILE, "avg_loc1": 0.0}
COLD_START_PROFILE = None

# Case description -> (profile, amounts, expected labels, column overrides for the default payment).
CASES = {
    "an ordinary row": (WARM_PROFILE, [100], "none", {}),
    "value is strict": (WARM_PROFILE, [500, 500.01], "none value", {}),
    "flags stick forwards only": (WARM_PROFILE, [90, 1000, 80], "none value value", {}),
    "at the limit is not over it": (WARM_PROFILE, [1500, 1501], "value limit", {}),
    "geo is strict": (WARM_PROFILE, [90, 91], "none geo", {"location_1": [52, 52.5]}),
    "a zero mean turns geo off": (
        EQUATOR_PROFILE,
        [90],
        "none",
        {"location_1": [0], "location_2": [60]},
    ),
    "nine rows": (WARM_PROFILE, range(11, 20), "none " * 9, {}),
    "ten rows": (WARM_PROFILE, range(11, 21), "freq " * 10, {}),
    "a burst with tied times": (
        WARM_PROFILE,
        [1499, 1498.99, 1498.98],
        "close_to_limit " * 3,
        {"ms": [0, 0, 0]},
    ),
    "a third of the gap is too slow": (
        WARM_PROFILE,
        [1499, 1498, 1497],
        "value " * 3,
        {"ms": [0, 2500, 5000]},
    ),
    "a jump labels the earlier row too": (
        WARM_PROFILE,
        [90, 91],
        "card_copy " * 2,
        {"location_2": [20, 24]},
    ),
    "a jump west is not seen": (
        WARM_PROFILE,
        [90, 91],
        "none geo",
        {"location_2": [20, 16]},
    ),
    "a step of three degrees": (
        WARM_PROFILE,
        [90, 91],
        "none none",
        {"location_2": [18.5, 21.5]},
    ),
    "one is tiny": (WARM_PROFILE, [50, 1, 0.99, 0.98], "micro " * 4, {}),
    "rounded beats value": (
        WARM_PROFILE,
        [300, 400, 500, 600, 700],
        "rounded " * 5,
        {},
    ),
    "repeats need not be adjacent": (
        WARM_PROFILE,
        [90, 250, 80, 250, 250],
        "none " + "identical " * 4,
        {},
    ),
    "a raised limit": (
        WARM_PROFILE,
        [90, 2850],
        "none limit_change",
        {"card_limit": [1500, 3000]},
    ),
    "both bounds of a raised limit are strict": (
        WARM_PROFILE,
        [2550, 3000],
        "value value",
        {"card_limit": [3000, 3000]},
    ),
    "a cold start": (COLD_START_PROFILE, [1000, 1501], "none limit", {}),
    "a cold card is never quick": (
        COLD_START_PROFILE,
        [1499, 1498, 1497],
        "none " * 3,
        {"ms": [0, 0, 0]},
    ),
    "unless time runs backwards": (
        COLD_START_PROFILE,
        [1499, 1498, 1497],
        "close_to_limit " * 3,
        {"ms": [2000, 1000, 0]},
    ),
    "shares are taken in doubles": (
        WARM_PROFILE,
        [2.85, 2.1, 2.2],
        "close_to_limit " * 3,
        {"card_limit": [3, 3, 3]},
    ),
    "zero is tiny before it is round": (WARM_PROFILE, [0, 0, 0], "micro " * 3, {}),
    "the first four priorities": (
        WARM_PROFILE,
        [1501, *range(12, 19), 1499, 2900],
        "freq " * 8 + "close_to_limit limit_change",
        {"card_limit": [1500] * 9 + [3000]},
    ),
    "limit beats micro": (
        WARM_PROFILE,
        [0.5, 0.6, 1501, 0.7],
        "micro micro limit limit",
        {},
    ),
    "micro beats card_copy": (
        WARM_PROFILE,
        [0.5, 0.6, 0.7],
        "micro " * 3,
        {"location_2": [20, 24, 24]},
    ),
    "card_copy beats rounded": (
        WARM_PROFILE,
        [100, 200, 300],
        "card_copy " * 3,
        {"location_1": [50, 54, 54]},
    ),
    "rounded beats identical": (WARM_PROFILE, [300] * 3, "rounded " * 3, {}),
    "identical beats geo": (
        WARM_PROFILE,
        [250] * 3,
        "identical " * 3,
        {"location_1": [55] * 3},
    ),
    "geo beats value": (WARM_PROFILE, [1000], "geo", {"location_1": [55]}),
}
CARD_ID_BY_CASE = {case: card_id for card_id, case in enumerate(CASES)}


def make_case_rows(case: str) -> list[dict]:
    _, amounts, _, column_overrides = CASES[case]
    rows = []
    for index, amount in enumerate(amounts):
        overrides = {name: values[index] for name, values in column_overrides.items()}
        event_time_ms = START_MS + overrides.pop("ms", index * 1000)
        card_id = CARD_ID_BY_CASE[case]
        rows.append(
            make_payment(
                100 * card_id + index,
                card_id=card_id,
                amount=amount,
                transaction_time=event_time_ms,
                **overrides
            )
        )
    return rows


def score_cases(spark, thresholds: Thresholds) -> dict[str, list[dict]]:
    rows = [row for case in CASES for row in reversed(make_case_rows(case))]
    profile_rows = [
        {"card_id": CARD_ID_BY_CASE[case], **profile}
        for case, (profile, *_) in CASES.items()
        if profile
    ]
    profiles_df = make_df(
        spark,
        profile_rows,
        {"card_id": "bigint", "n_normal": "bigint", **PROFILE_SCHEMA},
    )
    scored_rows = collect_dicts(
        encode_verdicts(
            score(CardWindows(make_df(spark, rows)), profiles_df, thresholds)
        ).orderBy("seq")
    )
    return {
        case: [
            json.loads(row["payload"])
            for row in scored_rows
            if row["card_id"] == card_id
        ]
        for case, card_id in CARD_ID_BY_CASE.items()
    }


def labels(verdicts: list[dict]) -> list[str]:
    return [
        verdict["anomaly_name"].removesuffix("_anomaly_flag") for verdict in verdicts
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    return score_cases(spark, Thresholds())


@pytest.mark.parametrize("case", CASES)
def test_assigns_expected_labels(verdicts, case):
    expected = CASES[case][2].split()
    assert labels(verdicts[case]) == expected
    assert [verdict["anomaly"] for verdict in verdicts[case]] == [
        "N" if label == "none" else "Y" for label in expected
    ]
    assert [verdict["event"] for verdict in verdicts[case]] == [
        extract_event(row) for row in make_case_rows(case)
    ]


@pytest.mark.parametrize(
    "case, evidence",
    [
        ("an ordinary row", {"avg_amount": 100, "last_limit": 1500}),
        ("a raised limit", {"avg_amount": 100, "last_limit": 1500}),
        (
            "unless time runs backwards",
            {"avg_amount": 0, "avg_time": 0, "avg_diffs": -1000},
        ),
        ("ten rows", {"avg_amount": 100, "no_trx": 10}),
        ("at the limit is not over it", {"avg_amount": 100}),
        ("one is tiny", {"avg_amount": 100, "amounts_window": [50, 1, 0.99, 0.98]}),
        ("a jump labels the earlier row too", {"avg_amount": 100, "max_diff": 4}),
        (
            "rounded beats value",
            {"avg_amount": 100, "amounts_window": [300, 400, 500, 600, 700]},
        ),
        (
            "repeats need not be adjacent",
            {"avg_amount": 100, "amounts_window": [90, 250, 80, 250, 250], "count": 5},
        ),
        ("geo is strict", {"avg_loc1": 50, "avg_loc2": 20}),
        ("value is strict", {"avg_amount": 100}),
    ],
)
def test_message_contains_only_highest_priority_rule_evidence(verdicts, case, evidence):
    last_verdict = verdicts[case][-1]
    assert {
        key: value
        for key, value in last_verdict.items()
        if key not in ("anomaly_name", "anomaly", "event")
    } == evidence


def test_applies_custom_thresholds(spark):
    thresholds = Thresholds(
        sticky=False, jumps_any_direction=True, freq_rows=9, value_multiple=4.5
    )
    verdicts_by_case = score_cases(spark, thresholds)
    assert labels(verdicts_by_case["flags stick forwards only"]) == [
        "none",
        "value",
        "none",
    ]
    assert labels(verdicts_by_case["a jump west is not seen"]) == ["card_copy"] * 2
    assert labels(verdicts_by_case["nine rows"]) == ["freq"] * 9
    assert labels(verdicts_by_case["value is strict"]) == ["value"] * 2


def test_identical_rule_treats_zero_and_negative_zero_as_equal(spark):
    rows = [
        make_payment(seq, amount=amount) for seq, amount in enumerate([0.0, -0.0, 0.0])
    ]
    flagged_df = get_flagged_rows(
        CardWindows(make_df(spark, rows)), "identical", ["n_same"]
    )
    assert [row.n_same for row in flagged_df.collect()] == [3, 3, 3]


def test_profile_based_rule_raises_without_profiles(spark):
    with pytest.raises(ValueError, match="needs card profiles"):
        get_flagged_rows(CardWindows(make_df(spark, [])), "geo", [])


@pytest.mark.parametrize(
    "build",
    [
        lambda: Thresholds(value_multiple=float("nan")),
        lambda: Thresholds(geo_degrees="2"),
        lambda: Thresholds(round_amount=0),
        lambda: Windowing(seconds=0),
        lambda: Windowing(clock="reviewed_at"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
