"""Tests for scoring with feedback, checked against the brute-force reference model."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from cardwarden.config import Thresholds, Windowing
from cardwarden.jobs.backfill import Backfill
from cardwarden.jobs.scoring import run_replay
from cardwarden.operators.feedback import score_with_feedback, compute_window_profiles
from cardwarden.operators.profiles import aggregate_profile_states
from cardwarden.operators.windows import CardWindows
from cardwarden.queries import detection, inputs, tuning
from cardwarden.queries.plain_sql import load_statement
from cardwarden.schemas import HISTORY_SCHEMA
from tests import model
from tests.builders import (
    collect_dicts,
    make_df,
    make_history_row,
    make_payment,
    settings,
    read_table_rows,
)
from tests.compare import assert_same_rows, run_sql


def archive(folder: str) -> list[dict]:
    return model.filter_valid_rows(read_table_rows(folder, "card_transactions"))


def collect_tuples(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def test_only_unflagged_rows_update_profile_for_next_window(spark):
    timed_amounts = [(0, 100), (10, 90), (11, 600), (12, 80), (20, 475), (21, 476)]
    rows = [
        make_payment(seq, seconds, amount=amount)
        for seq, (seconds, amount) in enumerate(timed_amounts)
    ]
    verdicts = (
        score_with_feedback(CardWindows(make_df(spark, rows))).orderBy("seq").collect()
    )
    assert [(row.avg_amount, row.anomaly) for row in verdicts] == list(
        zip([0, 100, 100, 100, 95, 95], "NNYYNY")
    )


def test_cold_start_replay_matches_reference_model(spark, sample_data):
    expected = model.replay(archive(sample_data), [])
    assert (
        dict(
            detection.score_replay(spark, sample_data)
            .select("seq", "anomaly_name")
            .collect()
        )
        == expected.labels
    )
    assert (
        sorted(collect_tuples(detection.profile_feedback(spark, sample_data)))
        == expected.windows
    )


@pytest.mark.parametrize(
    "thresholds",
    [
        Thresholds(),
        Thresholds(
            sticky=False,
            jumps_any_direction=True,
            value_multiple=1.5,
            near_limit_share=0.1,
            quick_run_rows=2,
        ),
        Thresholds(
            freq_rows=500,
            micro_rows=500,
            rounded_rows=500,
            jump_degrees=5000,
            raised_limit_share=0.01,
        ),
    ],
)
def test_profiles_are_exact_across_arrow_batches_and_split_windows(
    spark, awkward_data, split_everything, thresholds
):
    expected = model.replay(
        archive(awkward_data),
        read_table_rows(awkward_data, "transaction_history"),
        thresholds,
    )
    states_df = aggregate_profile_states(inputs.history(spark, awkward_data))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        profiles_df = compute_window_profiles(
            inputs.windows(spark, awkward_data), states_df, thresholds
        )
        assert sorted(collect_tuples(profiles_df)) == expected.windows


def test_replay_writes_verdicts_history_and_quarantine(
    spark, awkward_data, split_everything, tmp_path
):
    expected = model.replay(
        archive(awkward_data), read_table_rows(awkward_data, "transaction_history")
    )
    transactions_df = inputs.table(spark, awkward_data, "card_transactions")
    verdicts_df = run_replay(
        transactions_df, inputs.history(spark, awkward_data), str(tmp_path)
    )
    assert dict(verdicts_df.select("seq", "anomaly_name").collect()) == expected.labels
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/history").collect(),
        (row.values() for row in expected.history),
    )
    assert spark.read.parquet(
        f"{tmp_path}/quarantine"
    ).count() == transactions_df.count() - len(expected.labels)


def test_daily_backfill_matches_single_replay(spark, awkward_data):
    history = read_table_rows(awkward_data, "transaction_history")
    initial_counts = Counter(
        row["card_id"] for row in history if row["anomaly_flag"] == "N"
    )
    rows_by_card = defaultdict(list)
    for row in model.replay(archive(awkward_data), history).history:
        rows_by_card[row["card_id"]].append(row)
    profiles = {
        card_id: model.compute_profile(rows) for card_id, rows in rows_by_card.items()
    }
    expected = [
        (card_id, n_normal, n_normal - initial_counts[card_id], *values)
        for card_id, (n_normal, *values) in profiles.items()
        if n_normal
    ]
    assert sorted(
        collect_tuples(detection.score_backfill(spark, awkward_data))
    ) == sorted(expected)


def test_rerunning_day_overwrites_its_verdicts_and_profile_contribution(
    spark, tmp_path
):
    Backfill(spark, str(tmp_path)).start(
        make_df(spark, [make_history_row(amount=10.0)], HISTORY_SCHEMA)
    )
    for amounts in ([20.0], [20.0, 30.0]):
        rows = [make_payment(seq, amount=amount) for seq, amount in enumerate(amounts)]
        Backfill(spark, str(tmp_path)).run_day(make_df(spark, rows), date(2025, 3, 8))
    backfill = Backfill(spark, str(tmp_path))
    assert backfill.verdicts().count() == 2
    assert collect_tuples(
        backfill.profiles().select("n_normal", "n_added", "avg_amount")
    ) == [(3, 2, 20.0)]


def test_backfill_rejects_windows_that_cross_midnight(spark, tmp_path):
    with pytest.raises(ValueError, match="midnight"):
        Backfill(spark, str(tmp_path), windowing=Windowing(seconds=7))


def test_feedback_effect_compares_snapshot_and_feedback_labels(
    spark, awkward_data, split_everything
):
    feedback_labels = model.replay(
        archive(awkward_data), read_table_rows(awkward_data, "transaction_history")
    ).labels
    cards_by_label_pair = defaultdict(list)
    for row in run_sql(awkward_data, load_statement("score_snapshot")).to_pylist():
        cards_by_label_pair[row["anomaly_name"], feedback_labels[row["seq"]]].append(
            row["card_id"]
        )
    expected = [
        (*labels, len(card_ids), len(set(card_ids)))
        for labels, card_ids in cards_by_label_pair.items()
    ]
    assert any(
        snapshot_label != feedback_label
        for snapshot_label, feedback_label in cards_by_label_pair
    )
    assert_same_rows(tuning.feedback_effect(spark, awkward_data).collect(), expected)
