"""Maintain the current outcome of each reviewed transaction by incrementally merging analyst reviews."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.columns import aliased_columns
from cardwarden.operators.reviews import DECISION_EXPR
from cardwarden.plans.actions import cached
from cardwarden.sources.tables import FolderTable, StateTable, get_new_records

_OUTCOME_SCHEMA = {
    "seq": "bigint",
    "decision": "struct<reviewed_at: timestamp, review_id: bigint, is_fraud: boolean, fraud_kind: string>",
    "n_reviews": "bigint",
}


class OutcomeTable:
    """Review outcomes keyed by ``seq`` and stored under ``folder``. Handles out-of-order and duplicate reviews.

    A ledger of merged review IDs deduplicates reviews across batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._outcomes = StateTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, _merge_outcomes
        )
        self._ledger = FolderTable(
            spark, f"{folder}/merged_reviews", {"review_id": "bigint"}
        )

    def merge(self, reviews: DataFrame, batch_key: str) -> None:
        """Upsert a batch of reviews. A failed batch must be retried with the same key before merging another."""
        with cached(
            get_new_records(self._ledger.read(), reviews, "review_id")
        ) as new_reviews:
            updates = new_reviews.selectExpr(
                "seq", f"{DECISION_EXPR} AS decision", "1 AS n_reviews"
            )
            self._outcomes.upsert(_merge_outcomes(updates), batch_key)
            self._ledger.append(new_reviews, batch_key)

    def read(self, transactions: DataFrame) -> DataFrame:
        """Return the current outcomes, left-joined to ``transactions`` to add ``card_id``."""
        return (
            self._outcomes.read()
            .join(transactions.select("seq", "card_id"), "seq", "left")
            .selectExpr(
                "seq",
                "card_id",
                "decision.is_fraud",
                "decision.fraud_kind",
                "decision.reviewed_at AS decided_at",
                "n_reviews",
            )
        )


def _merge_outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("seq").agg(
        *aliased_columns(decision="max(decision)", n_reviews="sum(n_reviews)")
    )
