"""Tests for streaming jobs other than the detector. Batch boundaries, restarts and retries must not affect results."""

import pytest

from cardwarden.operators.throttle import NOTIFICATION_SCHEMA
from cardwarden.queries import inputs
from cardwarden.queries.plain_sql import load_statement, with_dependencies
from cardwarden.schemas import (
    INGESTED_TRANSACTION_SCHEMA,
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
)
from cardwarden.sources.dataset import TABLE_SCHEMAS
from cardwarden.sources.tables import FolderTable
from cardwarden.sources.topics import FolderTopic
from cardwarden.streaming.confirmation import ConfirmedFraudJoin
from cardwarden.streaming.ingest import Relay, TransactionIngest
from cardwarden.streaming.monitor import (
    LabelRates,
    Monitor,
    ProfileUpdater,
    VerdictSplitter,
)
from cardwarden.streaming.notifications import AlertThrottle
from cardwarden.streaming.replay import split_into_time_chunks, replay_chunks
from cardwarden.streaming.stateful import (
    CardSessionizer,
    MessageDeduplicator,
    WindowBuffer,
)
from tests.builders import (
    START_MS,
    make_card_message,
    make_df,
    make_payment,
    publish_shuffled,
    make_reviews_df,
    make_verdict_message,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def feed(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/feed")


@pytest.fixture
def quarantine(spark, tmp_path):
    return FolderTable(spark, f"{tmp_path}/quarantine", REJECTED_MESSAGE_SCHEMA)


def card_messages(spark, *payments):
    return make_df(
        spark, [make_card_message(payment) for payment in payments], MESSAGE_SCHEMA
    )


def test_monitor_builds_tables_incrementally(
    spark, awkward_data, feed, quarantine, tmp_path
):
    messages_df, labels_df = (
        inputs.table(spark, awkward_data, name)
        for name in ("verdict_messages", "anomaly_labels")
    )

    def make_monitor():
        return Monitor(spark, feed, labels_df, quarantine, f"{tmp_path}/job")

    replay_chunks(split_into_time_chunks(messages_df, 2), feed, make_monitor)
    assert_matches_sql(
        make_monitor().legend(), awkward_data, load_statement("monitor_verdicts")
    )
    alerts_sql = with_dependencies(
        "SELECT seq FROM label_series WHERE series <> 'none'"
    )
    assert_matches_sql(
        make_monitor().alert_log.read().select("seq"), awkward_data, alerts_sql
    )
    assert (
        make_monitor().points.read().count() + quarantine.read().count()
        == messages_df.count()
    )
    assert not quarantine.read().filter("reason = 'unknown_label'").isEmpty()


def test_label_rates_include_arbitrarily_late_verdicts(
    spark, awkward_data, feed, quarantine, tmp_path
):
    def make_job():
        return LabelRates(spark, feed, quarantine, f"{tmp_path}/job")

    replay_chunks(
        split_into_time_chunks(
            inputs.table(spark, awkward_data, "verdict_messages"), 2
        )[::-1],
        feed,
        make_job,
    )
    assert_matches_sql(
        make_job().rates.read(), awkward_data, load_statement("stream_label_rates")
    )


WINDOW_JOBS = pytest.mark.parametrize(
    "kind, table, name",
    [
        (WindowBuffer, "card_messages", "buffer_card_window"),
        (CardSessionizer, "card_transactions", "stream_card_sessions"),
    ],
)


@WINDOW_JOBS
def test_windows_spanning_batches_are_emitted_once(
    spark, awkward_data, tmp_path, kind, table, name
):
    feed = FolderTopic(spark, f"{tmp_path}/feed", TABLE_SCHEMAS[table])

    def make_job():
        return kind(spark, feed, f"{tmp_path}/out", f"{tmp_path}/job")

    replay_chunks(
        split_into_time_chunks(inputs.table(spark, awkward_data, table), 3),
        feed,
        make_job,
    )
    count_before_finish = make_job().read().count()
    make_job().finish()
    assert 0 < count_before_finish < make_job().read().count()
    assert_matches_sql(make_job().read(), awkward_data, load_statement(name))


@WINDOW_JOBS
def test_out_of_order_backlog_read_file_by_file_matches_batch_result(
    spark, awkward_data, tmp_path, kind, table, name
):
    feed = FolderTopic(
        spark, f"{tmp_path}/feed", TABLE_SCHEMAS[table], files_per_batch=1
    )
    publish_shuffled(inputs.table(spark, awkward_data, table), feed)
    job = kind(spark, feed, f"{tmp_path}/out", f"{tmp_path}/job")
    job.finish()
    assert_matches_sql(job.read(), awkward_data, load_statement(name))
    assert job.late_rows.read().isEmpty() and job.open_rows().isEmpty()


def test_row_arriving_after_session_is_emitted_is_retained_and_recorded_as_late(
    spark, tmp_path
):
    feed = FolderTopic(spark, f"{tmp_path}/feed", TRANSACTION_SCHEMA)
    job = CardSessionizer(spark, feed, f"{tmp_path}/out", f"{tmp_path}/job")
    replay_chunks(
        [make_df(spark, [make_payment(1, 0), make_payment(2, 3600)])], feed, lambda: job
    )
    feed.append(make_df(spark, [make_payment(3, 10), make_payment(4, 1800)]), "behind")
    job.finish()
    assert [row.n_rows for row in job.read().collect()] == [1, 1, 1, 1]
    assert [row.seq for row in job.late_rows.read().collect()] == [3]


def test_join_matches_all_reviews_from_out_of_order_feeds_read_file_by_file(
    spark, awkward_data, tmp_path
):
    payments_topic, reviews_topic = (
        FolderTopic(spark, f"{tmp_path}/{name}", TABLE_SCHEMAS[name], files_per_batch=1)
        for name in ("card_transactions", "fraud_reviews")
    )
    publish_shuffled(inputs.archive(spark, awkward_data), payments_topic)
    publish_shuffled(
        inputs.reviews(spark, awkward_data), reviews_topic, n_files=2, key="review_id"
    )
    job = ConfirmedFraudJoin(
        spark, payments_topic, reviews_topic, f"{tmp_path}/out", f"{tmp_path}/job"
    )
    job.catch_up()
    assert_matches_sql(job.read(), awkward_data, load_statement("stream_review_join"))


def test_join_matches_late_rows_to_rows_evicted_from_state(spark, tmp_path):
    payments_topic = FolderTopic(spark, f"{tmp_path}/a", TRANSACTION_SCHEMA)
    reviews_topic = FolderTopic(spark, f"{tmp_path}/b", REVIEW_SCHEMA)
    job = ConfirmedFraudJoin(
        spark, payments_topic, reviews_topic, f"{tmp_path}/out", f"{tmp_path}/job"
    )
    week_seconds = 7 * 86_400
    reviews_df = make_reviews_df(
        spark, (4, 60, True), (2, week_seconds, True), (1, 60, True), (5, 60, True)
    )
    batches = [
        ([make_payment(1), make_payment(2, week_seconds)], "review_id < 2"),
        ([make_payment(3, week_seconds)], "false"),
    ]
    for batch_id, (payments, review_filter) in enumerate(
        [*batches, ([make_payment(4), make_payment(5)], "review_id >= 2")]
    ):
        payments_topic.append(make_df(spark, payments), str(batch_id))
        reviews_topic.append(reviews_df.filter(review_filter), str(batch_id))
        job.catch_up()
    assert sorted(row.seq for row in job.waiting_payments().collect()) == [2, 3]
    assert sorted(row.seq for row in job.read().collect()) == [1, 2, 4, 5]


def test_join_matches_reviews_arriving_before_transactions(
    spark, awkward_data, tmp_path
):
    payments_topic = FolderTopic(spark, f"{tmp_path}/a", TRANSACTION_SCHEMA)
    reviews_topic = FolderTopic(spark, f"{tmp_path}/b", REVIEW_SCHEMA)

    def make_job():
        return ConfirmedFraudJoin(
            spark, payments_topic, reviews_topic, f"{tmp_path}/out", f"{tmp_path}/job"
        )

    replay_chunks([inputs.reviews(spark, awkward_data)], reviews_topic, make_job)
    replay_chunks(
        split_into_time_chunks(
            inputs.table(spark, awkward_data, "card_transactions"), 2
        ),
        payments_topic,
        make_job,
    )
    assert_matches_sql(
        make_job().read(), awkward_data, load_statement("stream_review_join")
    )


def test_deduplication_drops_redeliveries_but_retains_identical_and_late_payments(
    spark, feed, tmp_path
):
    def make_job():
        return MessageDeduplicator(spark, feed, f"{tmp_path}/out", f"{tmp_path}/job")

    payment = make_payment(1)
    identical_payment = make_payment(2)
    late_payment = make_payment(3, -30 * 86_400)
    replay_chunks(
        [
            card_messages(spark, payment, identical_payment, payment),
            card_messages(spark, identical_payment, late_payment),
        ],
        feed,
        make_job,
    )
    assert sorted(row.seq for row in make_job().read().collect()) == [1, 2, 3]


def test_cooldown_persists_across_restarts_and_is_not_extended(spark, feed, tmp_path):
    def make_alerts_df(*arrivals):
        return make_df(
            spark,
            [
                make_verdict_message(make_payment(*arrival), "geo_anomaly_flag")
                for arrival in arrivals
            ],
            MESSAGE_SCHEMA,
        )

    notifications = FolderTable(spark, f"{tmp_path}/sent", NOTIFICATION_SCHEMA)
    chunks = [
        make_alerts_df((2, 0), (1, 0), (3, 30)),
        make_alerts_df((4, 59.999999)),
        make_alerts_df((5, 60), (6, 119), (7, 120)),
    ]
    replay_chunks(
        chunks,
        feed,
        lambda: AlertThrottle(spark, feed, notifications, None, f"{tmp_path}/job"),
    )
    AlertThrottle(spark, feed, notifications, None, f"{tmp_path}/job").finish()
    assert sorted(notifications.read().select("seq", "n_suppressed").collect()) == [
        (1, 0),
        (5, 3),
        (7, 1),
    ]


def test_out_of_order_backlog_is_throttled_by_arrival_time(
    spark, awkward_data, quarantine, tmp_path
):
    feed = FolderTopic(spark, f"{tmp_path}/feed", files_per_batch=1)
    notifications = FolderTable(spark, f"{tmp_path}/sent", NOTIFICATION_SCHEMA)
    publish_shuffled(inputs.table(spark, awkward_data, "verdict_messages"), feed)
    AlertThrottle(spark, feed, notifications, quarantine, f"{tmp_path}/job").finish()
    assert_matches_sql(
        notifications.read(), awkward_data, load_statement("stream_alert_throttle")
    )


def test_checkpointed_offset_is_per_consumer_group_and_overrides_start(
    spark, feed, tmp_path
):
    def consume(group: str, start: str) -> list[int]:
        target = FolderTable(spark, f"{tmp_path}/{group}", MESSAGE_SCHEMA)
        source = FolderTopic(spark, feed.folder.path, start=start, group=group)
        Relay(spark, source, target, f"{tmp_path}/job").catch_up()
        return sorted(row.seq for row in target.read().collect())

    assert consume("first", "earliest") == []
    feed.append(card_messages(spark, make_payment(5)), "backlog")
    assert consume("second", "latest") == []
    feed.append(card_messages(spark, make_payment(2)), "news")
    assert consume("first", "latest") == [2, 5] and consume("second", "earliest") == [2]


def test_batch_processing_is_idempotent(spark, feed, quarantine, tmp_path):
    verdicts = [
        make_verdict_message(make_payment(1)),
        make_verdict_message(make_payment(2), "geo_anomaly_flag"),
        make_card_message(make_payment(3)),
    ]
    alerts_topic = FolderTopic(spark, f"{tmp_path}/alerts")
    normal_table = FolderTable(spark, f"{tmp_path}/normal", VERDICT_SCHEMA)
    splitter = VerdictSplitter(
        spark, feed, alerts_topic, normal_table, quarantine, f"{tmp_path}/splitter"
    )
    updater = ProfileUpdater(spark, feed, quarantine, f"{tmp_path}/keeper")
    for job in (splitter, splitter, updater, updater):
        job.process(job.decode(make_df(spark, verdicts, MESSAGE_SCHEMA)), "again")
    assert [
        sink.read().count() for sink in (alerts_topic, normal_table, quarantine)
    ] == [1, 1, 1]
    assert updater.profiles().first().n_normal == 1


def test_streaming_ingest_retains_late_rows_and_registers_view(spark, feed, tmp_path):
    target = FolderTable(spark, f"{tmp_path}/target", INGESTED_TRANSACTION_SCHEMA)
    query = TransactionIngest(spark, feed, target, None, f"{tmp_path}/job").start(
        "100 milliseconds"
    )
    try:
        for seq in range(3):
            feed.append(
                card_messages(
                    spark, make_payment(seq, transaction_time=START_MS - seq * 60_000)
                ),
                f"piece-{seq}",
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert target.read().count() == 3
    assert spark.table("card_events").isStreaming


def test_starting_from_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    feed = FolderTopic(spark, f"{tmp_path}/feed", start="latest")
    target = FolderTable(spark, f"{tmp_path}/target", INGESTED_TRANSACTION_SCHEMA)
    chunks = [
        card_messages(spark, make_payment(1, amount=1.0)),
        card_messages(spark, make_payment(2, amount=2.0)),
    ]
    replay_chunks(
        chunks,
        feed,
        lambda: TransactionIngest(spark, feed, target, None, f"{tmp_path}/job"),
    )
    assert [row.amount for row in target.read().collect()] == [2]


def test_job_with_new_checkpoint_appends_to_existing_table(spark, feed, tmp_path):
    target = FolderTable(spark, f"{tmp_path}/target", INGESTED_TRANSACTION_SCHEMA)
    feed.append(card_messages(spark, make_payment(1)), "only")
    for job_dir in ("first", "second"):
        TransactionIngest(spark, feed, target, None, f"{tmp_path}/{job_dir}").catch_up()
    assert target.read().count() == 2
