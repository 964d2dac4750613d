"""Tests for the streaming detector: micro-batches, restarts, failure recovery and window timing."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardwarden.operators.messages import decode_echoes, decode_verdicts
from cardwarden.queries import inputs, streams
from cardwarden.schemas import (
    EVENT_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
)
from cardwarden.sources.tables import FolderTable
from cardwarden.sources.topics import FolderTopic
from cardwarden.streaming.detector import Detector
from tests import model
from tests.builders import (
    make_card_message,
    collect_dicts,
    make_df,
    make_payment,
    publish_shuffled,
    read_table_rows,
)
from tests.compare import assert_same_rows


class DetectorHarness:
    """Holds a detector's source and sinks in one folder. Each run creates a new detector to simulate a restart."""

    def __init__(self, spark, folder, **feed_options):
        self.spark, self.folder = spark, folder
        self.feed = FolderTopic(spark, f"{folder}/feed", **feed_options)
        self.verdicts = FolderTopic(spark, f"{folder}/verdicts")
        self.history = FolderTable(spark, f"{folder}/history", HISTORY_SCHEMA)
        self.quarantine = FolderTable(
            spark, f"{folder}/quarantine", REJECTED_MESSAGE_SCHEMA
        )

    def send(self, *rows: dict) -> None:
        messages_df = make_df(
            self.spark, [make_card_message(row) for row in rows], MESSAGE_SCHEMA
        )
        self.feed.append(messages_df.coalesce(1), f"from-{rows[0]['seq']}")

    def detector(self, **overrides) -> Detector:
        sinks = {
            "verdicts": self.verdicts,
            "history": self.history,
            "quarantine": self.quarantine,
        }
        return Detector(
            self.spark, self.feed, folder=f"{self.folder}/job", **{**sinks, **overrides}
        )

    def published(self) -> list[tuple]:
        rows = decode_verdicts(self.verdicts.read()).orderBy("seq").collect()
        return [
            (row.seq, row.anomaly_name.removesuffix("_anomaly_flag"), row.avg_amount)
            for row in rows
        ]


class UnreachableSink:
    def append(self, df, batch_key):
        raise ConnectionError("the sink is down")


def compute_expected_replay(folder: str) -> model.ReplayResult:
    return model.replay(
        model.decode(read_table_rows(folder, "card_messages")),
        read_table_rows(folder, "transaction_history"),
    )


def test_published_labels_match_reference_model(spark, sample_data):
    result_df = streams.score_stream(spark, sample_data).select("seq", "anomaly_name")
    assert_same_rows(
        result_df.collect(), compute_expected_replay(sample_data).labels.items()
    )


def test_restart_stores_each_message_exactly_once(spark, awkward_data):
    expected = [row.values() for row in compute_expected_replay(awkward_data).history]
    assert_same_rows(
        streams.score_stream_restart(spark, awkward_data).collect(), expected
    )


def test_monitor_aggregates_published_verdicts(spark, awkward_data, split_everything):
    labels = compute_expected_replay(awkward_data).labels
    rows = model.decode(read_table_rows(awkward_data, "card_messages"))
    totals = streams.detect_and_monitor(spark, awkward_data).collect()
    assert len(totals) == 11
    for total in totals:
        label_rows = [row for row in rows if labels[row["seq"]] == total.anomaly_name]
        max_amount = max((row["amount"] for row in label_rows), default=None)
        assert total[2:] == (
            len(label_rows),
            len({row["card_id"] for row in label_rows}),
            max_amount,
        )


def test_windows_and_profiles_survive_restarts_and_failure_between_writes(
    spark, tmp_path
):
    harness = DetectorHarness(spark, tmp_path)
    harness.send(
        make_payment(1, 0, amount=100),
        make_payment(2, 10, amount=90),
        make_payment(3, 11, amount=600),
    )
    harness.detector().catch_up()
    assert harness.published() == [(1, "none", 0)]
    assert harness.detector().open_rows().count() == 2

    harness.send(
        make_payment(4, 12, amount=80),
        make_payment(5, 20, amount=475),
        make_payment(6, 21, amount=None),
    )
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        harness.detector(verdicts=UnreachableSink()).catch_up()
    assert harness.history.read().count() == 4

    harness.send(make_payment(7, 22, amount=476))
    harness.detector().finish()
    assert harness.published() == [
        (1, "none", 0),
        (2, "none", 100),
        (3, "value", 100),
        (4, "value", 100),
        (5, "none", 95),
        (7, "value", 95),
    ]
    assert harness.history.read().count() == 6
    assert [row.n_normal for row in harness.detector().profiles().collect()] == [3]
    assert [
        (row.seq, row.reason, row.field) for row in harness.quarantine.read().collect()
    ] == [(6, "missing", "amount")]


def test_rate_limited_backlog_keeps_windows_open_for_grace_period(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path, files_per_batch=1)
    harness.send(
        make_payment(1, 1, amount=0.5),
        make_payment(2, 2, amount=0.5),
        make_payment(3, 14, card_id=2),
    )
    harness.send(make_payment(4, 9, amount=0.5))
    harness.detector(grace_seconds=5).finish()
    assert [label for _, label, _ in harness.published()] == [
        "micro",
        "micro",
        "none",
        "micro",
    ]


def test_rejected_message_fails_job_without_quarantine(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    harness.send(make_payment(1, card_limit=None))
    with pytest.raises(StreamingQueryException, match="card_limit is missing"):
        harness.detector(quarantine=None).catch_up()


def test_shuffled_rate_limited_backlog_matches_reference_model(
    spark, awkward_data, tmp_path
):
    harness = DetectorHarness(spark, tmp_path, files_per_batch=1)
    publish_shuffled(inputs.table(spark, awkward_data, "card_messages"), harness.feed)
    harness.detector().learn_from(inputs.history(spark, awkward_data))
    harness.detector().finish()
    labels_df = decode_verdicts(harness.verdicts.read()).select("seq", "anomaly_name")
    assert_same_rows(
        labels_df.collect(), compute_expected_replay(awkward_data).labels.items()
    )


def test_future_timestamp_does_not_close_windows_of_other_cards(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    for rows in [make_payment(1, 1, amount=0.5), make_payment(2, 86_400, card_id=2)], [
        make_payment(3, 2, amount=0.5)
    ]:
        harness.send(*rows)
        harness.detector().catch_up()
    harness.send(make_payment(4, 9.9, amount=0.5), make_payment(5, 10, card_id=3))
    harness.detector().catch_up()
    assert harness.published() == [(1, "micro", 0), (3, "micro", 0), (4, "micro", 0)]


def test_message_past_grace_period_is_scored_and_recorded_as_late(spark, tmp_path):
    harness = DetectorHarness(spark, tmp_path)
    for rows in [make_payment(1, 1), make_payment(2, 11), make_payment(3, 24)], [
        make_payment(4, 9),
        make_payment(5, 19),
    ]:
        harness.send(*rows)
        harness.detector(grace_seconds=5).catch_up()
    harness.detector(grace_seconds=5).finish()
    assert [seq for seq, _, _ in harness.published()] == [1, 2, 3, 4, 5]
    assert [row.seq for row in harness.detector().late_rows.read().collect()] == [4]


def test_echoed_event_preserves_original_payload(spark, tmp_path):
    # Synthetic extra fields, some with names that collide with verdict fields.
    extra_fields = [
        "",
        r', "memo": 5, "memo": "żó\"łć \ud83d\ude00 }", "Z": {"a": [null, 1e400, 12345678901234567890123]}',
        r', "anomaly_name": "geo_anomaly_flag","event": {"amount": 9e9}, "\u00e9": NaN, "Amount": 1, "memo": {}',
    ]
    messages = [make_card_message(make_payment(seq, 10 * seq)) for seq in range(3)]
    for message, extra_json in zip(messages, extra_fields):
        message["payload"] = f" {message['payload'][:-1]}{extra_json}}}\n"
    harness = DetectorHarness(spark, tmp_path)
    harness.feed.append(make_df(spark, messages, MESSAGE_SCHEMA), "all")
    harness.detector(echo=True).catch_up()
    harness.detector(echo=True).finish()
    assert harness.published() == [(0, "none", 0), (1, "none", 100), (2, "none", 100)]
    assert harness.history.read().columns == list(HISTORY_SCHEMA)
    assert sorted(decode_echoes(harness.verdicts.read(), "memo").collect()) == [
        (0, "none", messages[0]["payload"], [], None),
        (1, "none", messages[1]["payload"], ["Z", "memo"], 'żó"łć 😀 }'),
        (
            2,
            "none",
            messages[2]["payload"],
            ["Amount", "anomaly_name", "event", "memo", "é"],
            None,
        ),
    ]


def test_echo_does_not_change_labels_on_sample_data(spark, sample_data):
    labels = compute_expected_replay(sample_data).labels
    expected = []
    for message in read_table_rows(sample_data, "card_messages"):
        if message["seq"] in labels:
            event = model.parse_object(message["payload"])
            memo = event["memo"] if isinstance(event.get("memo"), str) else None
            extra_keys = sorted(event.keys() - EVENT_SCHEMA)
            expected.append(
                (
                    message["seq"],
                    labels[message["seq"]],
                    message["payload"],
                    extra_keys,
                    memo,
                )
            )
    assert any(memo for *_, memo in expected)
    assert_same_rows(streams.echo_sender_keys(spark, sample_data).collect(), expected)


def test_processing_time_windows_close_on_time_even_when_idle(
    spark, awkward_data, capfd
):
    result_df = streams.score_wall_clock(spark, awkward_data)
    arrival_times = {row["seq"]: row["arrived_at"] for row in collect_dicts(result_df)}
    valid_rows = model.decode(read_table_rows(awkward_data, "card_messages"))
    rows = [{**row, "arrived_at": arrival_times[row["seq"]]} for row in valid_rows]
    expected = model.replay(
        rows, read_table_rows(awkward_data, "transaction_history")
    ).labels
    assert_same_rows(
        result_df.select("seq", "anomaly_name").collect(), expected.items()
    )

    window_ends = sorted(
        {ts.timestamp() // 10 * 10 + 10 for ts in arrival_times.values()}
    )
    batch_dirs = {
        Path(path.removeprefix("file:")).parent for path in result_df.inputFiles()
    }
    publish_times = sorted(batch_dir.stat().st_mtime for batch_dir in batch_dirs)
    assert len(window_ends) == len(publish_times) == 3 and all(
        end <= ts < end + 10 for end, ts in zip(window_ends, publish_times)
    )
    assert (
        not spark.streams.active and "Exception in thread" not in capfd.readouterr().err
    )
