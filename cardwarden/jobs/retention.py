"""Archive expired rows to limit the size of the live history without changing any card's profile."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.profiles import (
    PROFILE_STATE_SCHEMA,
    merge_states,
    aggregate_profile_states,
    states_to_profiles,
)
from cardwarden.schemas import HISTORY_SCHEMA, PROFILE_SCHEMA
from cardwarden.sources.folders import Folder
from cardwarden.sources.tables import FolderTable, StateTable

_SUMMARY_SCHEMA = {**PROFILE_STATE_SCHEMA, "n_rows": "bigint"}
_EPOCH = datetime.fromtimestamp(0, UTC)


class RetainedHistory:
    """A history stored under ``folder`` as a ``live`` table, an ``archive``, and a per-card ``summary`` of the archive.

    Each run makes three writes with the same batch key, starting with the archive. After a failure, the next run
    completes the pending batch from the archived rows before starting another, so no row is archived or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.archive = FolderTable(spark, f"{folder}/archive", HISTORY_SCHEMA)
        self._live = StateTable(spark, f"{folder}/live", HISTORY_SCHEMA)
        self._summary = StateTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, _merge_summaries
        )
        self._completed = Folder(spark, f"{folder}/completed_moves")

    def append(self, rows: DataFrame, batch_key: str) -> None:
        """Append a batch to the live table. Retrying the most recent batch is a no-op."""
        self._live.upsert(rows, batch_key)

    def exists(self) -> bool:
        """Return whether any batch has been appended."""
        return self._live.is_started()

    def read(self) -> DataFrame:
        """Read the live table."""
        return self._live.read()

    def retire(self, cutoff: datetime) -> None:
        """Archive live rows whose ``transaction_time`` is before ``cutoff``. Rows with a null time are retained."""
        if (pending_batch := self.archive.batch(self._next_move())) is not None:
            self._complete(self.read().exceptAll(pending_batch))
        cutoff_micros = (cutoff.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)
        is_expired = f"transaction_time < {cutoff_micros}BD / 1000"
        if not (expired := self.read().filter(is_expired)).isEmpty():
            self.archive.append(expired, self._next_move())
            self._complete(self.read().filter(f"({is_expired}) IS NOT TRUE"))

    def profiles(self) -> DataFrame:
        """Return each card's ``n_live`` and ``n_archived`` counts and combined profile, without scanning the archive."""
        live = extend(_summarise(self.read()), n_live="n_rows", n_archived="0L")
        archived = extend(self._summary.read(), n_live="0L", n_archived="n_rows")
        states = merge_states(
            live.unionByName(archived),
            n_live="sum(n_live)",
            n_archived="sum(n_archived)",
        )
        return states_to_profiles(states.fillna(0, "n_normal")).select(
            "card_id", "n_live", "n_archived", "n_normal", *PROFILE_SCHEMA
        )

    def _next_move(self) -> str:
        return f"move.{len(self._completed.names()):08d}"

    def _complete(self, retained: DataFrame) -> None:
        batch_key = self._next_move()
        self._summary.upsert(_summarise(self.archive.batch(batch_key)), batch_key)
        self._live.replace(retained, batch_key)
        self._completed.publish_text(batch_key, "completed")


def _summarise(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("card_id")
        .agg(*aliased_columns(n_rows="count(*)"))
        .join(aggregate_profile_states(rows), "card_id", "left")
    )


def _merge_summaries(rows: DataFrame) -> DataFrame:
    return merge_states(rows, n_rows="sum(n_rows)")
