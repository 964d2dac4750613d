"""Queries that run a streaming job to the end of a stored feed and read back the job's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics.baselines import find_history_outliers
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.jobs.corrections import CorrectableHistory
from cardwarden.jobs.history import find_missing_rows
from cardwarden.operators.messages import (
    decode_echoes,
    decode_verdicts,
    read_storable_verdicts,
)
from cardwarden.operators.profiles import to_history_rows
from cardwarden.operators.throttle import NOTIFICATION_SCHEMA
from cardwarden.operators.validation import accepted
from cardwarden.plans.actions import run_concurrently
from cardwarden.plans.scratch import save, create_scratch_folder
from cardwarden.queries import inputs
from cardwarden.schemas import (
    HISTORY_SCHEMA,
    INGESTED_TRANSACTION_SCHEMA,
    PROCESSED_EVENT_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    VERDICT_SCHEMA,
    Schema,
)
from cardwarden.sources.dataset import Dataset
from cardwarden.sources.tables import FolderTable
from cardwarden.sources.topics import StreamSource, FolderTopic
from cardwarden.streaming.application import Application
from cardwarden.streaming.confirmation import ConfirmedFraudJoin
from cardwarden.streaming.detector import AUDITED_VERDICT_SCHEMA, Detector
from cardwarden.streaming.ingest import (
    CopyJob,
    CounterIngest,
    HistoryIngest,
    Relay,
    TransactionIngest,
)
from cardwarden.streaming.monitor import (
    LabelRates,
    Monitor,
    ProfileUpdater,
    VerdictSplitter,
)
from cardwarden.streaming.notifications import (
    INSTANT_ALERT_SCHEMA,
    AlertThrottle,
    InstantAlerts,
)
from cardwarden.streaming.replay import split_into_time_chunks, replay_chunks
from cardwarden.streaming.stateful import CardSessionizer, WindowBuffer

_LABEL_COLUMNS = ("seq", "card_id", "amount", "anomaly_name", "anomaly")
_RECEIVED_SCHEMA: Schema = {
    "group_name": "string",
    "seq": "bigint",
    "instalment": "int",
    "payload": "string",
}


class _RunContext:
    """Provides a dataset's stored feeds and a scratch folder for all outputs of a single run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.feed = Dataset(spark, folder).feed
        self.work = create_scratch_folder(spark, "stream")
        self.job_folder = f"{self.work}/job"
        self.quarantine = self.table("quarantine", REJECTED_MESSAGE_SCHEMA)

    def table(self, name: str, schema: Schema) -> FolderTable:
        return FolderTable(self.spark, f"{self.work}/{name}", schema)

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.work}/{name}")

    def published(self, topic: str) -> DataFrame:
        return decode_verdicts(self.topic(topic).read(), with_evidence=False)

    def detector(self, source: StreamSource, **options) -> Detector:
        sinks = {
            "verdicts": self.topic("verdicts"),
            "history": self.table("history", HISTORY_SCHEMA),
        }
        return Detector(
            self.spark,
            source,
            quarantine=self.quarantine,
            folder=self.job_folder,
            **sinks | options,
        )

    def copy(
        self, job_cls: type[CopyJob], feed_name: str, table_name: str, schema: Schema
    ) -> DataFrame:
        target = self.table(table_name, schema)
        job_cls(
            self.spark, self.feed(feed_name), target, self.quarantine, self.job_folder
        ).catch_up()
        return target.read()


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming detector's verdicts, with profiles bootstrapped from history and updated as it runs."""
    ctx = _RunContext(spark, folder)
    detector = ctx.detector(ctx.feed("card_messages"))
    detector.learn_from(inputs.history(spark, folder))
    detector.finish()
    return ctx.published("verdicts").select(*_LABEL_COLUMNS)


def score_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history table after the detector stops halfway, reprocesses its last batch and resumes."""
    ctx = _RunContext(spark, folder)
    topic = ctx.topic("messages")
    history = ctx.table("history", HISTORY_SCHEMA)
    history.append(inputs.history(spark, folder), "opening")
    first_half_df, second_half_df = split_into_time_chunks(
        inputs.table(spark, folder, "card_messages"), 2
    )

    ctx.detector(topic).learn_from(history.read())
    replay_chunks([first_half_df], topic, lambda: ctx.detector(topic))

    restarted_detector = ctx.detector(topic)
    restarted_detector.process(
        restarted_detector.decode(first_half_df), restarted_detector.batch_key(0)
    )
    topic.append(second_half_df, "rest")
    restarted_detector.finish()
    return history.read()


def score_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Run the detector on processing time until its last window expires and return the verdicts.

    The stored feed is published in three chunks, each in a new ten-second interval. ``arrived_at`` is the read time.
    """
    ctx = _RunContext(spark, folder)
    topic = ctx.topic("messages")
    chunks = split_into_time_chunks(inputs.table(spark, folder, "card_messages"), 3)
    detector = ctx.detector(topic, wall_clock=True)
    detector.learn_from(inputs.history(spark, folder))
    detector.run_until_idle(
        partial(topic.append, chunk_df, f"part-{index}")
        for index, chunk_df in enumerate(chunks)
    )
    return ctx.published("verdicts").select(*_LABEL_COLUMNS, "arrived_at")


def live_history_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Return labels and the profiles used to score them, with history backfilled and outliers flagged at noon."""
    ctx = _RunContext(spark, folder)
    history_df = inputs.history(spark, folder)
    topic = ctx.topic("messages")
    audit_table = ctx.table("audit", AUDITED_VERDICT_SCHEMA)
    history = CorrectableHistory(
        spark, ctx.table("history", HISTORY_SCHEMA), f"{ctx.work}/corrections"
    )
    history.append(history_df, "opening")
    messages_df = inputs.table(spark, folder, "card_messages")
    is_morning = "arrived_at < TIMESTAMP '2025-03-11 12:00:00Z'"

    def create_detector() -> Detector:
        return ctx.detector(topic, history=history, audit=audit_table)

    create_detector().learn_from(history.read())
    topic.append(messages_df.filter(is_morning), "morning")
    create_detector().finish()

    published_df = to_history_rows(
        accepted(
            read_storable_verdicts(inputs.table(spark, folder, "verdict_messages"))
        )
    )
    outliers_df = extend(find_history_outliers(history_df), new_flag="'Y'")
    create_detector().correct_history(
        find_missing_rows(published_df, history_df), outliers_df, "noon"
    )

    topic.append(messages_df.filter(f"NOT {is_morning}"), "afternoon")
    create_detector().finish()
    return audit_table.read()


def echo_sender_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return verdicts that pass through the sender's full message, including extra keys and the memo field."""
    ctx = _RunContext(spark, folder)
    detector = ctx.detector(ctx.feed("card_messages"), echo=True)
    detector.learn_from(inputs.history(spark, folder))
    detector.finish()
    return decode_echoes(ctx.topic("verdicts").read(), "memo")


def consumer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a feed in three chunks and return the messages received by two independent consumer groups."""
    ctx = _RunContext(spark, folder)
    starting_offsets = {"detector": "earliest", "ingest": "latest"}
    topic = ctx.topic("messages")
    sinks = {
        group: ctx.table(f"received/{group}", _RECEIVED_SCHEMA)
        for group in starting_offsets
    }

    def consume(group: str, chunk_id: int) -> None:
        source = FolderTopic(
            spark, topic.folder.path, start=starting_offsets[group], group=group
        )
        tags = {"group_name": repr(group), "instalment": str(chunk_id)}
        Relay(spark, source, sinks[group], ctx.job_folder, **tags).catch_up()

    chunk_expr = "1 + " + " + ".join(
        f"int(arrived_at >= TIMESTAMP '2025-03-11 {hour}:00:00Z')" for hour in (10, 16)
    )
    for chunk_id, groups in (
        (1, starting_offsets),
        (2, ["ingest"]),
        (3, starting_offsets),
        (3, starting_offsets),
    ):
        topic.append(
            inputs.table(spark, folder, "card_messages").filter(
                f"{chunk_expr} = {chunk_id}"
            ),
            f"part-{chunk_id}",
        )
        run_concurrently(
            spark, *(partial(consume, group, chunk_id) for group in groups)
        )
    return ctx.table("received", _RECEIVED_SCHEMA).read()


def detect_and_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the detector and monitor end to end on the card messages and return the monitor's totals per label."""
    ctx = _RunContext(spark, folder)
    labels_df = inputs.table(spark, folder, "anomaly_labels")
    history = ctx.table("history", HISTORY_SCHEMA)
    application = Application(
        spark,
        ctx.feed("card_messages"),
        ctx.topic("verdicts"),
        history,
        labels_df,
        ctx.job_folder,
    )
    application.detector.learn_from(inputs.history(spark, folder))
    application.finish()
    return application.monitor.reach()


def monitor_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Process the full verdict feed and return the monitor's legend, with totals per label and per flag."""
    ctx = _RunContext(spark, folder)
    labels_df = inputs.table(spark, folder, "anomaly_labels")
    monitor = Monitor(
        spark, ctx.feed("verdict_messages"), labels_df, ctx.quarantine, ctx.job_folder
    )
    monitor.catch_up()
    return monitor.legend()


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the card messages into a typed table and return it."""
    return _RunContext(spark, folder).copy(
        TransactionIngest, "card_messages", "transactions", INGESTED_TRANSACTION_SCHEMA
    )


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the counter probe messages into a typed table and return it."""
    return _RunContext(spark, folder).copy(
        CounterIngest, "counter_messages", "processed_events", PROCESSED_EVENT_SCHEMA
    )


def sink_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the verdict feed into a new history table and return it."""
    return _RunContext(spark, folder).copy(
        HistoryIngest, "verdict_messages", "history", HISTORY_SCHEMA
    )


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per card after three incremental ingestion runs and a final restart with no new data."""
    ctx = _RunContext(spark, folder)
    topic = ctx.topic("messages")
    table = ctx.table("transactions", INGESTED_TRANSACTION_SCHEMA)

    def create_ingest_job() -> TransactionIngest:
        return TransactionIngest(spark, topic, table, ctx.quarantine, ctx.job_folder)

    replay_chunks(
        split_into_time_chunks(inputs.table(spark, folder, "card_messages"), 3),
        topic,
        create_ingest_job,
    )
    create_ingest_job().catch_up()
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        total_amount="sum(amount)",
        first_time="min(transaction_time)",
        last_time="max(transaction_time)",
    )
    return table.read().groupBy("card_id").agg(*agg_exprs)


def split_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Route verdicts to an alert topic or a table of normal transactions and return the union of both outputs."""
    ctx = _RunContext(spark, folder)
    alerts_topic = ctx.topic("alerts")
    normal_table = ctx.table("normal", VERDICT_SCHEMA)
    VerdictSplitter(
        spark,
        ctx.feed("verdict_messages"),
        alerts_topic,
        normal_table,
        ctx.quarantine,
        ctx.job_folder,
    ).catch_up()
    output_columns = ("anomaly_name", "card_id", "amount", "transaction_time")
    alerts_df = ctx.published("alerts").selectExpr(
        "seq", "'alerts' AS destination", *output_columns
    )
    return alerts_df.union(
        normal_table.read().selectExpr(
            "seq", "'normal' AS destination", *output_columns
        )
    )


def stream_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert card profiles from the verdict feed, restarting once halfway, and return the profile table."""
    ctx = _RunContext(spark, folder)
    topic = ctx.topic("verdicts")

    def create_updater() -> ProfileUpdater:
        return ProfileUpdater(spark, topic, ctx.quarantine, ctx.job_folder)

    replay_chunks(
        split_into_time_chunks(inputs.table(spark, folder, "verdict_messages"), 2),
        topic,
        create_updater,
    )
    return create_updater().profiles()


def stream_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts per label in one-hour windows that slide every 15 minutes."""
    ctx = _RunContext(spark, folder)
    job = LabelRates(
        spark, ctx.feed("verdict_messages"), ctx.quarantine, ctx.job_folder
    )
    job.catch_up()
    return job.rates.read()


def stream_instant_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return immediate alerts from the four rules that need only the message and the stored profile."""
    ctx = _RunContext(spark, folder)
    profiles_df = save(inputs.profiles(spark, folder), f"{ctx.work}/profiles")
    alerts_table = ctx.table("alerts", INSTANT_ALERT_SCHEMA)
    InstantAlerts(
        spark,
        ctx.feed("card_messages"),
        profiles_df,
        alerts_table,
        ctx.quarantine,
        ctx.job_folder,
    ).catch_up()
    return alerts_table.read().select("seq", "card_id", "amount", "anomaly_name")


def stream_alert_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Return notifications throttled to one per minute per card and label, restarting the job once halfway."""
    ctx = _RunContext(spark, folder)
    topic = ctx.topic("verdicts")
    notifications_table = ctx.table("notifications", NOTIFICATION_SCHEMA)
    first_half_df, second_half_df = split_into_time_chunks(
        inputs.table(spark, folder, "verdict_messages"), 2
    )

    def create_throttle() -> AlertThrottle:
        return AlertThrottle(
            spark, topic, notifications_table, ctx.quarantine, ctx.job_folder
        )

    replay_chunks([first_half_df], topic, create_throttle)
    topic.append(second_half_df, "rest")
    create_throttle().finish()
    return notifications_table.read()


def buffer_card_window(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer each card's messages in ten-second windows and emit each complete window when it closes."""
    ctx = _RunContext(spark, folder)
    job = WindowBuffer(
        spark, ctx.feed("card_messages"), f"{ctx.work}/windows", ctx.job_folder
    )
    job.finish()
    return job.read()


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the transaction feed by card."""
    ctx = _RunContext(spark, folder)
    job = CardSessionizer(
        spark, ctx.feed("card_transactions"), f"{ctx.work}/sessions", ctx.job_folder
    )
    job.finish()
    return job.read()


def stream_review_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviews that confirm fraud within a day of the transaction, using a stream-stream join."""
    ctx = _RunContext(spark, folder)
    transactions_feed = ctx.feed("card_transactions")
    reviews_feed = ctx.feed("fraud_reviews")
    job = ConfirmedFraudJoin(
        spark, transactions_feed, reviews_feed, f"{ctx.work}/matches", ctx.job_folder
    )
    job.catch_up()
    return job.read()
