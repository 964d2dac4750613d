"""Jobs that notify cardholders: low-latency alerts and rate-limited notifications."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics.alerts import RAISES_ALERT
from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.operators.messages import read_card_messages
from cardwarden.operators.scoring import get_instant_alerts
from cardwarden.operators.throttle import (
    THROTTLE_KEY_SCHEMA,
    COOLDOWN_SCHEMA,
    throttle_alerts,
    merge_pauses,
    get_cooldown_updates,
)
from cardwarden.plans.actions import fan_out
from cardwarden.schemas import ARRIVAL_SCHEMA, TRANSACTION_SCHEMA
from cardwarden.sources.tables import Sink, StateTable
from cardwarden.sources.topics import StreamSource
from cardwarden.streaming.frontier import WatermarkBufferedJob
from cardwarden.streaming.job import MessageJob
from cardwarden.streaming.monitor import VerdictJob

INSTANT_ALERT_SCHEMA = {**TRANSACTION_SCHEMA, "anomaly_name": "string"}


class InstantAlerts(MessageJob):
    """Apply the non-windowed rules and emit alerts in the same micro-batch that delivers the message.

    ``profiles`` is read for every batch, so it should be a materialized table rather than a query over the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        profiles: DataFrame,
        alerts: Sink,
        quarantine: Sink | None,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, source, quarantine, folder)
        self.profiles = profiles
        self.alerts = alerts
        self.thresholds = thresholds

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode card messages."""
        return read_card_messages(messages)

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Append the batch's alerts."""
        return [
            lambda: self.alerts.append(
                get_instant_alerts(rows, self.profiles, self.thresholds), batch_key
            )
        ]


class AlertThrottle(VerdictJob, WatermarkBufferedJob):
    """Emit at most one alert per cooldown period for each card and label, with the count suppressed before it.

    An alert is evaluated only after the watermark passes it, so that an earlier one in a later batch still counts.
    """

    held_schema = ARRIVAL_SCHEMA | THROTTLE_KEY_SCHEMA
    closes_at = "(unix_micros(arrived_at) + 1)"

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        notifications: Sink,
        quarantine: Sink | None,
        folder: str,
        pause_seconds: int = 60,
        grace_seconds: int = 0,
    ) -> None:
        if pause_seconds <= 0:
            raise ValueError("pause_seconds must be positive")
        super().__init__(spark, source, quarantine, folder)
        self.notifications = notifications
        self.pause_seconds = pause_seconds
        self.grace_seconds = grace_seconds
        self._pauses = StateTable(
            spark, f"{folder}/pauses", COOLDOWN_SCHEMA, merge_pauses
        )

    def hold(self, incoming_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
        """Buffer only alerts; other verdicts just advance the watermark."""
        return super().hold(incoming_df.filter(RAISES_ALERT), buffered_df)

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Throttle the alerts released from the buffer, send notifications, and record the cooldowns they start."""
        return [lambda: self._notify(rows, batch_key)]

    def _notify(self, alerts: DataFrame, batch_key: str) -> None:
        cooldowns = self._pauses.read(
            before=batch_key, keys=alerts.select(*THROTTLE_KEY_SCHEMA)
        )
        fan_out(
            throttle_alerts(alerts, cooldowns, self.pause_seconds),
            lambda notifications: self.notifications.append(notifications, batch_key),
            lambda notifications: self._pauses.upsert(
                get_cooldown_updates(alerts, notifications), batch_key
            ),
        )
