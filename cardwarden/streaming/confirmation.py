"""Stream-stream join of analyst reviews with transactions.

Each side is buffered in a state table until the other side's watermark rules out a match. Late rows that arrive behind
that watermark are looked up in the other topic's stored files instead, so no match is lost regardless of batch order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.clock import HOUR, MICROS_PER_SECOND
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.actions import cached, run_concurrently
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.schemas import REVIEW_SCHEMA, TRANSACTION_SCHEMA, Schema
from cardwarden.sources.folders import Folder
from cardwarden.sources.tables import (
    FolderTable,
    StateTable,
    filter_by_key_range,
    get_new_records,
)
from cardwarden.sources.topics import FolderTopic
from cardwarden.streaming.frontier import BEGINNING, WatermarkState, WatermarkStore
from cardwarden.streaming.job import StreamJob

_PAYMENT_SCHEMA: Schema = {
    name: TRANSACTION_SCHEMA[name]
    for name in ("seq", "arrived_at", "card_id", "amount")
}
_CONFIRMATION_SCHEMA: Schema = {
    name: REVIEW_SCHEMA[name]
    for name in ("seq", "reviewed_at", "review_id", "fraud_kind")
}
MATCH_SCHEMA: Schema = {
    **{
        name: (_PAYMENT_SCHEMA | _CONFIRMATION_SCHEMA)[name]
        for name in ("review_id", "seq", "card_id", "amount", "fraud_kind")
    },
    "delay_seconds": "bigint",
}


class ConfirmedFraudJoin(StreamJob):
    """Join a stream of typed transactions with reviews that confirm them as fraud within ``hours`` of their arrival.

    Either side may arrive first, and either may be out of order. Each matching review is appended to ``output`` once.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: FolderTopic,
        reviews: FolderTopic,
        output: str,
        folder: str,
        hours: int = 24,
    ) -> None:
        super().__init__(spark, source, folder)
        self.output = FolderTable(spark, output, MATCH_SCHEMA)
        self._patience = hours * HOUR * MICROS_PER_SECOND
        self._payments = _JoinSide(
            source,
            self.folder.subfolder("payments"),
            _PAYMENT_SCHEMA,
            valid_transactions,
        )
        self._reviews = _JoinSide(
            reviews,
            self.folder.subfolder("reviews"),
            _CONFIRMATION_SCHEMA,
            _filter_fraud_reviews,
        )

    def read(self) -> DataFrame:
        """Return the matches written so far."""
        return self.output.read()

    def waiting_payments(self) -> DataFrame:
        """Return the transactions buffered to match future reviews."""
        return self._payments.waiting.read()

    def stream(self) -> DataFrame:
        """Return the union of both streams. Reviews are the rows with a non-null ``review_id``."""
        reviews = self._reviews.feed.subscribe(self.position.subfolder("reviews"))
        return self.source.subscribe(self.position).unionByName(
            reviews, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_key: str) -> None:
        """Append the batch's matches and buffer the rows that may still match in a later batch."""
        with cached(batch_df):
            payment_watermark, payments = self._payments.take_in(
                batch_df.filter("review_id IS NULL"), batch_key
            )
            review_watermark, reviews = self._reviews.take_in(
                batch_df.filter("review_id IS NOT NULL"), batch_key
            )
            self._payments.forget_before = (
                review_watermark.released_before - self._patience
            )
            self._reviews.forget_before = payment_watermark.released_before

            late_payments = self._payments.before(
                payments, payment_watermark.released_before
            )
            late_reviews = self._reviews.before(
                reviews, review_watermark.released_before
            )
            all_payments = payments.union(
                self._payments.partners(reviews, late_reviews, batch_key)
            )
            all_reviews = reviews.union(
                self._reviews.partners(payments, late_payments, batch_key)
            )
            joined_df = salted_lookup_join(
                all_reviews,
                all_payments.dropDuplicates(["seq"]),
                ["seq"],
                "review_id",
                like=reviews,
            )
            delay_expr = "(unix_micros(reviewed_at) - unix_micros(arrived_at))"
            in_window_df = joined_df.filter(
                f"{delay_expr} BETWEEN 0 AND {self._patience}"
            )
            with cached(
                in_window_df.selectExpr(
                    "*", f"{delay_expr} DIV {MICROS_PER_SECOND} AS delay_seconds"
                )
            ) as matches:
                run_concurrently(
                    self.spark,
                    lambda: self.output.append(
                        get_new_records(self.read(), matches, "review_id"), batch_key
                    ),
                    lambda: self._payments.waiting.upsert(payments, batch_key),
                    lambda: self._reviews.waiting.upsert(
                        reviews.join(matches, "review_id", "left_anti"), batch_key
                    ),
                )


class _JoinSide:
    """One side of the join, with its buffered rows in ``waiting``. The second column of ``schema`` is its event time."""

    def __init__(
        self,
        topic: FolderTopic,
        folder: Folder,
        schema: Schema,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.feed, self.forget_before = topic, BEGINNING
        self._clock = list(schema)[1]
        self._columns = list(schema)
        self._usable = filter_fn
        self._marks = WatermarkStore(folder.subfolder("frontier"))
        self.waiting = StateTable(
            folder.spark, f"{folder.path}/waiting", schema, self._unforgotten
        )

    def take_in(
        self, df: DataFrame, batch_key: str
    ) -> tuple[WatermarkState, DataFrame]:
        """Advance this side's watermark for a batch, and return its state with the rows eligible to join."""

        def compute_watermark() -> tuple[int, int]:
            max_event_time = df.selectExpr(f"max(unix_micros({self._clock}))").first()[
                0
            ]
            if max_event_time is None:
                return BEGINNING, BEGINNING
            min_unread_time = self.feed.unread_from(df, self._clock)
            watermark = (
                max_event_time
                if min_unread_time is None
                else min(max_event_time, min_unread_time)
            )
            return watermark, watermark

        return self._marks.for_batch(batch_key, compute_watermark), self._usable(
            df
        ).select(self._columns)

    def before(self, df: DataFrame, cutoff_micros: int) -> DataFrame:
        """Return the rows whose event time is before ``cutoff_micros``."""
        return df.filter(
            f"unix_micros({self._clock}) < {cutoff_micros}"
            if cutoff_micros > BEGINNING
            else "false"
        )

    def partners(
        self, other_df: DataFrame, late_other_df: DataFrame, batch_key: str
    ) -> DataFrame:
        """Return this side's earlier rows that match the other side's new rows on ``seq``. May contain duplicates."""
        buffered_df = self.waiting.read(before=batch_key, keys=other_df.select("seq"))
        if late_other_df.isEmpty():
            return buffered_df
        stored_df = self._usable(
            filter_by_key_range(self.feed.read(), late_other_df, "seq")
        ).select(self._columns)
        return buffered_df.union(
            stored_df.join(late_other_df.select("seq").distinct(), "seq", "left_semi")
        )

    def _unforgotten(self, df: DataFrame) -> DataFrame:
        return df.filter(f"unix_micros({self._clock}) >= {self.forget_before}")


def _filter_fraud_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter("is_fraud")
