"""Tests for how corrections, analyst reviews and retention affect the history and subsequent profiles."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cardwarden.jobs.backfill import Backfill, ReviewFeedback
from cardwarden.jobs.corrections import CorrectableHistory
from cardwarden.jobs.retention import RetainedHistory
from cardwarden.operators.profiles import build_card_profiles
from cardwarden.queries import detection, streams
from cardwarden.queries.plain_sql import load_statement
from cardwarden.schemas import HISTORY_SCHEMA
from cardwarden.sources.tables import StateTable
from tests import model
from tests.builders import (
    timestamp_at,
    make_df,
    make_history_row,
    make_payment,
    make_reviews_df,
    read_table_rows,
)
from tests.compare import assert_same_rows, run_sql
from tests.test_detector import DetectorHarness, UnreachableSink

REFLAGGED_HISTORY_SCHEMA = {**HISTORY_SCHEMA, "new_flag": "string"}
FIRST_DAY = date(2025, 3, 8)
SECOND_DAY = date(2025, 3, 9)
DAY = 86_400


def build_audit_rows(rows: list[dict], replay: model.ReplayResult) -> list[tuple]:
    """Return each row's seq, card ID and label, plus the profile used to score its window."""
    profiles_by_window = {
        (card_id, start): profile for card_id, start, _, _, *profile in replay.windows
    }
    return [
        (
            row["seq"],
            row["card_id"],
            replay.labels[row["seq"]],
            *profiles_by_window[model.get_window_key(row)],
        )
        for row in rows
    ]


def test_later_windows_use_corrected_history_without_double_counting(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    outlier = make_history_row(amount=1000.0)
    harness.history = CorrectableHistory(spark, harness.history, f"{tmp_path}/ledger")
    harness.history.append(
        make_df(
            spark,
            [make_history_row(amount=10.0), outlier, make_history_row(card_id=2)],
            HISTORY_SCHEMA,
        ),
        "opening",
    )
    harness.detector().learn_from(harness.history.read())
    harness.send(make_payment(1, 0, amount=20.0), make_payment(2, 10, amount=200.0))
    harness.detector().catch_up()

    added_df = make_df(spark, [make_history_row(amount=30.0)], HISTORY_SCHEMA)
    reflagged_df = make_df(
        spark,
        [{**row, "new_flag": "Y"} for row in (outlier, outlier, make_history_row(5))],
        REFLAGGED_HISTORY_SCHEMA,
    )
    for _ in range(2):
        harness.detector().correct_history(added_df, reflagged_df, "first")
    harness.send(make_payment(3, 11, card_id=2))
    harness.detector().finish()
    assert harness.published() == [(1, "none", 505), (2, "value", 20), (3, "none", 100)]
    assert dict(
        harness.detector().profiles().select("card_id", "n_normal").collect()
    ) == {1: 3, 2: 2}
    flag_counts = Counter(
        (int(row.amount), row.anomaly_flag)
        for row in harness.history.read().filter("card_id = 1").collect()
    )
    assert flag_counts == Counter(
        [(10, "N"), (20, "N"), (30, "N"), (200, "Y"), (1000, "Y")]
    )


def test_correction_is_rejected_while_failed_batch_awaits_retry(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    harness.history = CorrectableHistory(spark, harness.history, f"{tmp_path}/ledger")
    harness.send(make_payment(1))
    with pytest.raises(StreamingQueryException):
        harness.detector(verdicts=UnreachableSink()).finish()
    with pytest.raises(RuntimeError, match="catch up first"):
        harness.detector().correct_history(
            make_df(spark, [make_history_row()], HISTORY_SCHEMA),
            make_df(spark, [], REFLAGGED_HISTORY_SCHEMA),
            "early",
        )


def test_mid_stream_correction_matches_replays_before_and_after(spark, sample_data):
    initial_history = read_table_rows(sample_data, "transaction_history")
    noon = datetime(2025, 3, 11, 12, tzinfo=UTC)
    rows = model.decode(read_table_rows(sample_data, "card_messages"))
    morning_rows, afternoon_rows = (
        [row for row in rows if (row["arrived_at"] < noon) == before_noon]
        for before_noon in (True, False)
    )
    morning_replay = model.replay(morning_rows, initial_history)

    corrected_counts = Counter(
        tuple(row.values())
        for row in run_sql(sample_data, load_statement("history_repair")).to_pylist()
    )
    for profile in run_sql(sample_data, load_statement("robust_profile")).to_pylist():
        normal_rows = [
            row
            for row in initial_history
            if (row["card_id"], row["anomaly_flag"]) == (profile["card_id"], "N")
        ]
        sorted_rows = sorted(
            (row for row in normal_rows if row["amount"] is not None),
            key=lambda row: row["amount"],
        )
        for row in sorted_rows[profile["n_kept"] :]:
            corrected_counts.update(
                {
                    tuple(row.values()): -1,
                    tuple((row | {"anomaly_flag": "Y"}).values()): 1,
                }
            )
    history = [
        dict(zip(HISTORY_SCHEMA, values)) for values in corrected_counts.elements()
    ] + morning_replay.history[len(initial_history) :]
    afternoon_replay = model.replay(afternoon_rows, history)
    assert (
        afternoon_replay.windows
        != model.replay(afternoon_rows, morning_replay.history).windows
    )
    result_df = streams.live_history_correction(spark, sample_data)
    assert_same_rows(
        result_df.collect(),
        build_audit_rows(morning_rows, morning_replay)
        + build_audit_rows(afternoon_rows, afternoon_replay),
    )


def test_review_feedback_matches_daily_replay_on_reflagged_history(spark, awkward_data):
    rows = model.filter_valid_rows(read_table_rows(awkward_data, "card_transactions"))
    history = read_table_rows(awkward_data, "transaction_history")
    reviews = sorted(
        read_table_rows(awkward_data, "fraud_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    labels, expected = {}, []

    def get_flags_before(day: date) -> dict[int, str]:
        prior_reviews = [
            review
            for review in reviews
            if review["reviewed_at"].date() < day and review["is_fraud"] is not None
        ]
        is_fraud_by_seq = {
            review["seq"]: review["is_fraud"] for review in prior_reviews
        }
        return {
            seq: "NY"[is_fraud_by_seq.get(seq, label != "none")]
            for seq, label in labels.items()
        }

    for day in sorted({row["arrived_at"].date() for row in rows}):
        flags, day_rows = get_flags_before(day), [
            row for row in rows if row["arrived_at"].date() == day
        ]
        prior_rows = [
            model.to_history_row(row, flags[row["seq"]])
            for row in rows
            if row["seq"] in flags
        ]
        replay = model.replay(day_rows, history + prior_rows)
        labels |= replay.labels
        expected += build_audit_rows(day_rows, replay)
    final_flags = get_flags_before(date.max)
    result_df = detection.review_feedback(spark, awkward_data)
    assert_same_rows(
        result_df.collect(), [(*row, final_flags[row[0]]) for row in expected]
    )


def test_reviews_apply_from_next_midnight_and_daily_runs_are_idempotent(
    spark, tmp_path
):
    transactions_df = make_df(
        spark,
        [
            make_payment(1, 0, amount=700.0),
            make_payment(2, 10, amount=40.0),
            make_payment(3, 20),
            make_payment(4, DAY),
        ],
    )
    reviews_df = make_reviews_df(
        spark, (1, 60, False), (2, DAY - 0.000001, True), (3, DAY, True)
    )
    ReviewFeedback(spark, str(tmp_path)).start(
        make_df(spark, [make_history_row()], HISTORY_SCHEMA)
    )
    for day in FIRST_DAY, SECOND_DAY, FIRST_DAY, SECOND_DAY:
        (job := ReviewFeedback(spark, str(tmp_path))).run_day(
            transactions_df, reviews_df, day
        )
    assert dict(job.history().select("seq", "anomaly_flag").collect()) == {
        1: "N",
        2: "Y",
        3: "N",
        4: "N",
    }
    verdicts = sorted(
        job.verdicts().select("seq", "anomaly", "profile.avg_amount").collect()
    )
    assert verdicts == [(1, "Y", 100), (2, "N", 100), (3, "N", 70), (4, "N", 300)]


def test_rerunning_day_removes_stale_rows_when_validity_changes(spark, tmp_path):
    Backfill(spark, str(tmp_path)).start(
        make_df(spark, [make_history_row()], HISTORY_SCHEMA)
    )
    for amount, n_valid in (None, 0), (20.0, 1), (None, 0):
        backfill = Backfill(spark, str(tmp_path))
        backfill.run_day(make_df(spark, [make_payment(1, amount=amount)]), FIRST_DAY)
        assert (
            backfill.verdicts().count()
            == backfill.profiles().first().n_added
            == n_valid
        )
        assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1 - n_valid


@pytest.mark.parametrize("failing_step", ["upsert", "replace"])
def test_retention_recovers_from_failed_run(spark, tmp_path, monkeypatch, failing_step):
    expired_rows = [make_history_row(-20, amount=10.0)] * 2 + [
        make_history_row(-20, "Y", card_id=2),
        make_history_row(-0.0001),
    ]
    rows = [
        *expired_rows,
        make_history_row(0, card_limit=9),
        make_history_row(transaction_time=None),
    ]
    RetainedHistory(spark, str(tmp_path)).append(
        make_df(spark, rows, HISTORY_SCHEMA), "opening"
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StateTable, failing_step, UnreachableSink.append)
        RetainedHistory(spark, str(tmp_path)).retire(timestamp_at(-10))
    for _ in range(2):
        (table := RetainedHistory(spark, str(tmp_path))).retire(timestamp_at(0))
    assert_same_rows(
        table.archive.read().collect(), [row.values() for row in expired_rows]
    )
    assert_same_rows(
        table.read().collect(), [row.values() for row in rows[len(expired_rows) :]]
    )
    _, *profile = build_card_profiles(make_df(spark, rows, HISTORY_SCHEMA)).first()
    assert_same_rows(
        table.profiles().collect(), [(1, 2, 3, *profile), (2, 0, 1, 0, *[0.0] * 5)]
    )
    assert not any("archive" in path for path in table.profiles().inputFiles())
