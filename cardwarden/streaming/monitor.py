"""Jobs that consume the verdict stream and maintain tables for dashboards and other detectors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.analytics.alerts import RAISES_ALERT, SERIES_LABEL
from cardwarden.functions.clock import interval_start
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.messages import encode_verdicts, read_verdict_messages
from cardwarden.operators.profiles import (
    PROFILE_STATE_SCHEMA,
    to_history_rows,
    merge_states,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.operators.rules import NORMAL_LABEL
from cardwarden.operators.validation import reject_where
from cardwarden.plans.sizes import broadcast_if_small
from cardwarden.schemas import VERDICT_SCHEMA
from cardwarden.sources.merging import MERGE_EVERY
from cardwarden.sources.tables import FolderTable, Sink, StateTable
from cardwarden.sources.topics import StreamSource
from cardwarden.streaming.job import MessageJob

POINT_SCHEMA = {
    "seq": "bigint",
    "series": "string",
    "card_id": "bigint",
    "transaction_time": "double",
    "amount": "double",
}
LABEL_TOTAL_SCHEMA = {"anomaly_name": "string", "n_verdicts": "bigint"}
LABEL_RATE_SCHEMA = {
    "window_start": "timestamp",
    **LABEL_TOTAL_SCHEMA,
    "n_alerts": "bigint",
    "max_amount": "double",
}


class VerdictJob(MessageJob):
    """Base class for jobs that consume the verdict stream."""

    needs_evidence = False

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode verdicts."""
        return read_verdict_messages(messages, self.needs_evidence)


class Monitor(VerdictJob):
    """Maintain per-label totals, the plot's data ``points`` and an ``alert_log`` in the job's folder.

    An alert is rejected if its label is not one of the alert labels in ``labels``.
    """

    needs_evidence = True

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        labels: DataFrame,
        quarantine: Sink | None,
        folder: str,
    ) -> None:
        super().__init__(spark, source, quarantine, folder)
        self.labels = labels
        self.points = FolderTable(spark, f"{folder}/points", POINT_SCHEMA, MERGE_EVERY)
        self.alert_log = FolderTable(
            spark, f"{folder}/alert_log", VERDICT_SCHEMA, MERGE_EVERY
        )
        self._totals = StateTable(
            spark,
            f"{folder}/totals",
            LABEL_TOTAL_SCHEMA,
            _merge_totals,
            compact_every=1,
        )

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode verdicts, assign each to its plot series, and reject unknown labels."""
        known_labels = broadcast_if_small(
            self.labels.selectExpr("anomaly_name AS series", "true AS is_known")
        )
        verdicts = extend(super().check(messages), series=SERIES_LABEL).join(
            known_labels, "series", "left"
        )
        return reject_where(
            verdicts, "is_known IS NULL", "anomaly_name", "unknown_label"
        )

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Upsert the label totals and append the batch's points and alerts."""
        counts = _merge_totals(
            rows.selectExpr("series AS anomaly_name", "1 AS n_verdicts")
        )
        return [
            lambda: self._totals.upsert(counts, batch_key),
            lambda: self.points.append(rows, batch_key),
            lambda: self.alert_log.append(rows.filter(RAISES_ALERT), batch_key),
        ]

    def legend(self) -> DataFrame:
        """Return each label with its verdict count, its legend text, and the total for its flag (normal or alert)."""
        labels = self.labels.join(self._totals.read(), "anomaly_name", "left").fillna(
            0, "n_verdicts"
        )
        return labels.selectExpr(
            "*",
            "concat(display_name, ': ', n_verdicts) AS legend",
            f"sum(n_verdicts) OVER (PARTITION BY anomaly_name = '{NORMAL_LABEL}') AS flag_total",
        )

    def reach(self) -> DataFrame:
        """Return each label with its verdict count, distinct card count, and maximum amount."""
        agg_exprs = {
            "n_verdicts": "count(*)",
            "n_cards": "count(DISTINCT card_id)",
            "max_amount": "max(amount)",
        }
        per_label = (
            self.points.read()
            .groupBy(*aliased_columns(anomaly_name="series"))
            .agg(*aliased_columns(**agg_exprs))
        )
        labels = self.labels.select("anomaly_name", "display_name")
        return labels.join(per_label, "anomaly_name", "left").fillna(
            0, ["n_verdicts", "n_cards"]
        )


class LabelRates(VerdictJob):
    """Maintain per-label aggregates over sliding windows of arrival time.

    Each batch's aggregates are merged into the stored ones, so late verdicts are always counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        quarantine: Sink | None,
        folder: str,
        window_minutes: int = 60,
        slide_minutes: int = 15,
    ) -> None:
        if window_minutes % slide_minutes:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(spark, source, quarantine, folder)
        self.window_minutes = window_minutes
        self.slide_minutes = slide_minutes
        self.rates = StateTable(
            spark, f"{folder}/rates", LABEL_RATE_SCHEMA, _merge_rates
        )

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Pre-aggregate the batch per slide interval, so only aggregates are expanded into overlapping windows."""
        slide_totals = _merge_rates(
            extend(
                rows,
                window_start=interval_start("arrived_at", self.slide_minutes * 60),
                n_verdicts="1",
                n_alerts=f"int({RAISES_ALERT})",
                max_amount="amount",
            )
        )
        window = F.window(
            "window_start",
            f"{self.window_minutes} minutes",
            f"{self.slide_minutes} minutes",
        )
        updates = _merge_rates(
            extend(
                slide_totals.withColumn("window", window), window_start="window.start"
            )
        )
        return [lambda: self.rates.upsert(updates, batch_key)]


class ProfileUpdater(VerdictJob):
    """Incrementally update each card's profile from verdicts flagged exactly N, without reading any history."""

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        quarantine: Sink | None,
        folder: str,
    ) -> None:
        super().__init__(spark, source, quarantine, folder)
        self._states = StateTable(
            spark, f"{folder}/profiles", PROFILE_STATE_SCHEMA, merge_states
        )

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Upsert the profile state of the cards in the batch."""
        return [
            lambda: self._states.upsert(
                aggregate_profile_states(to_history_rows(rows)), batch_key
            )
        ]

    def profiles(self) -> DataFrame:
        """Return the current profiles."""
        return states_to_profiles(self._states.read())


class VerdictSplitter(VerdictJob):
    """Publish alerts, with their evidence, to a dedicated topic, and append all other verdicts to a table."""

    needs_evidence = True

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        alerts: Sink,
        normal: Sink,
        quarantine: Sink | None,
        folder: str,
    ) -> None:
        super().__init__(spark, source, quarantine, folder)
        self.alerts = alerts
        self.normal = normal

    def writes(self, rows: DataFrame, batch_key: str) -> list[Callable[[], None]]:
        """Route each verdict in the batch to exactly one sink."""
        return [
            lambda: self.alerts.append(
                encode_verdicts(rows.filter(RAISES_ALERT)), batch_key
            ),
            lambda: self.normal.append(rows.filter(f"NOT {RAISES_ALERT}"), batch_key),
        ]


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("anomaly_name").agg(
        *aliased_columns(n_verdicts="sum(n_verdicts)")
    )


def _merge_rates(rows: DataFrame) -> DataFrame:
    agg_exprs = aliased_columns(
        n_verdicts="sum(n_verdicts)",
        n_alerts="sum(n_alerts)",
        max_amount="max(max_amount)",
    )
    return rows.groupBy("window_start", "anomaly_name").agg(*agg_exprs)
