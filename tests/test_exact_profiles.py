"""Boundary-value tests for profiles, checked against the brute-force reference model."""

from itertools import combinations

from cardwarden.operators.feedback import score_with_feedback, compute_window_profiles
from cardwarden.operators.profiles import (
    merge_states,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.operators.windows import CardWindows
from cardwarden.schemas import HISTORY_SCHEMA
from tests import model
from tests.builders import collect_dicts, make_df, make_history_row, make_payment

LAST_TIME = 9_999_999_999_999.998
LARGEST_AMOUNT = 9_999_999_999_999.99


def test_last_limit_orders_by_time_then_limit_with_nulls_first(spark):
    times = [None, -LAST_TIME, -0.0001, 0.0, LAST_TIME]
    limits = [None, -(2**31), -1, 2**31 - 1]
    rows = [
        make_history_row(transaction_time=time, card_limit=limit)
        for time in times
        for limit in limits
    ]
    pairs = list(combinations(rows, 2))
    sides = (
        [{**pair[side], "card_id": card_id} for card_id, pair in enumerate(pairs)]
        for side in (0, 1)
    )
    left_df, right_df = (make_df(spark, side, HISTORY_SCHEMA) for side in sides)
    expected = {
        card_id: model.compute_profile(pair).last_limit
        for card_id, pair in enumerate(pairs)
    }
    merged_df = merge_states(
        aggregate_profile_states(left_df).union(aggregate_profile_states(right_df))
    )
    for states_df in aggregate_profile_states(left_df.union(right_df)), merged_df:
        assert (
            dict(
                states_to_profiles(states_df).select("card_id", "last_limit").collect()
            )
            == expected
        )


def test_window_profile_sums_stay_exact_beyond_64_bits(spark):
    history = [make_history_row(amount=-LARGEST_AMOUNT)] * 16_384
    rows = [make_payment(seq, 10 * seq, amount=-LARGEST_AMOUNT) for seq in range(3)]
    profiles_df = compute_window_profiles(
        CardWindows(make_df(spark, rows)),
        aggregate_profile_states(make_df(spark, history, HISTORY_SCHEMA)),
    )
    cents = -999_999_999_999_999
    expected = [(n, float(n * cents) / (n * 100)) for n in range(16_384, 16_387)]
    assert sorted(profiles_df.select("n_normal", "avg_amount").collect()) == expected


def test_sequentially_dependent_verdicts_match_reference_model(spark):
    rows, total = [], 10.0
    for seq in range(200):
        rows.append(
            make_payment(
                seq,
                10 * seq,
                amount=round(4.999 * total / (seq + 1), 2),
                card_limit=2**31 - 1,
            )
        )
        total += rows[-1]["amount"]
    history = [make_history_row(amount=10.0, card_limit=2**31 - 1)]
    verdicts_df = score_with_feedback(
        CardWindows(make_df(spark, rows)),
        aggregate_profile_states(make_df(spark, history, HISTORY_SCHEMA)),
    )
    assert {
        row["seq"]: row["anomaly_name"] for row in collect_dicts(verdicts_df)
    } == model.replay(rows, history).labels
