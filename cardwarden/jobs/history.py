"""History table maintenance: reconciliation against the verdict feed, repair and compaction.

History rows have no primary key and duplicates are valid, so both sides are compared as multisets.
"""

from pyspark.sql import DataFrame

from cardwarden.functions.clock import EVENT_DAY_OR_UNKNOWN
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.messages import read_storable_verdicts
from cardwarden.operators.profiles import IS_ALERT, IS_NORMAL, to_history_rows
from cardwarden.operators.validation import accepted, refused
from cardwarden.plans.actions import cached, run_concurrently
from cardwarden.plans.reshape import repeat_rows
from cardwarden.schemas import HISTORY_SCHEMA, cast_exprs, to_ddl
from cardwarden.sources.tables import Sink, Table, overwrite_partitions

ROWS_PER_FILE = 20_000_000


def count_copies(published: DataFrame, history: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``in_feed`` and ``in_table``, using null-safe equality."""
    feed = published.selectExpr(*HISTORY_SCHEMA, "1 AS in_feed", "0 AS in_table")
    table = history.selectExpr(*HISTORY_SCHEMA, "0 AS in_feed", "1 AS in_table")
    return (
        feed.union(table)
        .groupBy(*HISTORY_SCHEMA)
        .agg(*aliased_columns(in_feed="sum(in_feed)", in_table="sum(in_table)"))
    )


def find_missing_rows(published: DataFrame, history: DataFrame) -> DataFrame:
    """Return the published rows missing from the history, once per missing occurrence."""
    missing_counts = count_copies(published, history).selectExpr(
        *HISTORY_SCHEMA, "in_feed - in_table AS n_lacking"
    )
    return repeat_rows(missing_counts, "n_lacking")


def reconcile(verdict_messages: DataFrame, history: DataFrame) -> DataFrame:
    """Count the matched, feed-only and table-only rows per event day."""
    counts = count_copies(
        to_history_rows(accepted(read_storable_verdicts(verdict_messages))), history
    )
    match_counts = extend(
        counts, event_day=EVENT_DAY_OR_UNKNOWN, in_both="least(in_feed, in_table)"
    )
    return match_counts.groupBy("event_day").agg(
        *aliased_columns(
            n_matched="sum(in_both)",
            n_feed_only="sum(in_feed - in_both)",
            n_table_only="sum(in_table - in_both)",
        )
    )


def repair(
    verdict_messages: DataFrame, history: Table, quarantine: Sink, batch_key: str
) -> None:
    """Append the published verdicts that are missing from the history. The repair is idempotent.

    ``batch_key`` identifies this repair; use a new key when the input contains additional verdicts.
    """
    with cached(read_storable_verdicts(verdict_messages)) as validated:
        missing_rows = find_missing_rows(
            to_history_rows(accepted(validated)), history.read()
        )
        run_concurrently(
            validated.sparkSession,
            lambda: history.append(missing_rows, batch_key),
            lambda: quarantine.append(refused(validated), batch_key),
        )


def compact(
    history: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite the history partitioned by ``event_day`` and return a manifest of the written table.

    Rebalancing writes one file per small partition and splits large ones. A rerun overwrites the partitions.
    """
    with_event_day = history.selectExpr(
        *cast_exprs(HISTORY_SCHEMA), f"{EVENT_DAY_OR_UNKNOWN} AS event_day"
    )
    overwrite_partitions(
        with_event_day.hint("rebalance", "event_day"), path, "event_day", rows_per_file
    )
    compacted = history.sparkSession.read.schema(
        to_ddl({**HISTORY_SCHEMA, "event_day": "string"})
    ).parquet(path)
    return compacted.groupBy("event_day").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_normal=f"count_if({IS_NORMAL})",
            n_alerts=f"count_if({IS_ALERT})",
            n_cards="count(DISTINCT card_id)",
            total_amount="sum(CAST(amount AS DECIMAL(38,2)))",
        )
    )
