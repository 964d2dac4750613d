"""Throttle alerts to one notification per cooldown period for each key, which is a card and a label.

Whether an alert is due depends on which earlier ones were sent, so each key is processed in order. A hot key is split
into time buckets that are processed in parallel. A bucket depends on earlier ones only for the time of the last
notification, which comes from a small summary of each bucket's end state for every possible first notification.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.functions.clock import MICROS_PER_SECOND, interval_number
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.plans.hot_keys import HotKeys
from cardwarden.schemas import Schema, to_ddl

THROTTLE_KEY_SCHEMA: Schema = {"card_id": "bigint", "anomaly_name": "string"}
NOTIFICATION_SCHEMA: Schema = {
    "seq": "bigint",
    **THROTTLE_KEY_SCHEMA,
    "arrived_at": "timestamp",
    "n_suppressed": "bigint",
}
# Per-key state: the time of the last notification and the number of alerts suppressed since.
COOLDOWN_SCHEMA: Schema = {
    **THROTTLE_KEY_SCHEMA,
    "notified_micros": "bigint",
    "n_unreported": "bigint",
}

COOLDOWNS_PER_BUCKET = 60

_NEVER_NOTIFIED = -(2**62)
_BUCKET_KEYS = [*THROTTLE_KEY_SCHEMA, "stretch_no"]
_THROTTLE_KEY_WINDOW = f"PARTITION BY {', '.join(THROTTLE_KEY_SCHEMA)} ORDER BY micros"
_BUCKET_WINDOW = f"PARTITION BY {', '.join(_BUCKET_KEYS)} ORDER BY micros"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def throttle_alerts(
    alerts: DataFrame, cooldowns: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return the alerts to send, each with the number suppressed since the previous notification.

    ``cooldowns`` holds the state from earlier batches.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    hot_keys = HotKeys.find(alerts, list(THROTTLE_KEY_SCHEMA))
    bucket_expr = f"IF({hot_keys.is_hot}, {interval_number('arrived_at', cooldown_seconds * COOLDOWNS_PER_BUCKET)}, 0)"
    alerts = extend(alerts, stretch_no=bucket_expr, micros="unix_micros(arrived_at)")
    alerts_by_time = alerts.groupBy(*_BUCKET_KEYS, "micros").agg(
        *aliased_columns(seq="min(seq)", n_alerts="count(*)")
    )

    start_states = extend(cooldowns.filter(f"NOT {hot_keys.is_hot}"), stretch_no="0L")
    if hot_keys:
        start_states = start_states.unionByName(
            _get_bucket_start_states(
                alerts_by_time.filter(hot_keys.is_hot), cooldowns, cooldown_micros
            )
        )
    candidates = extend(
        alerts_by_time.join(start_states, _BUCKET_KEYS, "left"),
        n_before=f"coalesce(n_unreported, 0) + coalesce(sum(n_alerts) OVER ({_BUCKET_WINDOW} {_PRECEDING_ROWS_FRAME}), 0)",
        leaves_micros="micros",
    )
    return filter_by_cooldown(candidates, _BUCKET_KEYS, cooldown_micros).selectExpr(
        "seq",
        *THROTTLE_KEY_SCHEMA,
        "timestamp_micros(micros) AS arrived_at",
        f"n_before - coalesce(lag(n_before + 1) OVER ({_THROTTLE_KEY_WINDOW}), 0) AS n_suppressed",
    )


def get_cooldown_updates(alerts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the deltas to merge into the stored cooldown state for a batch of alerts and its notifications."""
    alert_deltas = alerts.selectExpr(
        *THROTTLE_KEY_SCHEMA, "bigint(NULL) AS notified_micros", "1L AS n_unreported"
    )
    notification_deltas = notifications.selectExpr(
        *THROTTLE_KEY_SCHEMA, "unix_micros(arrived_at)", "-1 - n_suppressed"
    )
    return merge_pauses(alert_deltas.union(notification_deltas))


def merge_pauses(rows: DataFrame) -> DataFrame:
    """Merge ``COOLDOWN_SCHEMA`` rows into one row per throttle key."""
    agg_exprs = aliased_columns(
        notified_micros="max(notified_micros)", n_unreported="sum(n_unreported)"
    )
    return rows.groupBy(*THROTTLE_KEY_SCHEMA).agg(*agg_exprs)


def _get_bucket_start_states(
    alerts_by_time: DataFrame, cooldowns: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Return each bucket's previous notification time and the count of prior alerts that no earlier batch reported."""
    candidate_end_states = _get_candidate_end_states(
        alerts_by_time, cooldown_micros
    ).join(cooldowns, list(THROTTLE_KEY_SCHEMA), "left")
    end_states = filter_by_cooldown(
        candidate_end_states, list(THROTTLE_KEY_SCHEMA), cooldown_micros
    ).select(*_BUCKET_KEYS, "leaves_micros")
    buckets = alerts_by_time.groupBy(_BUCKET_KEYS).agg(
        *aliased_columns(micros="min(micros)", n_alerts="sum(n_alerts)")
    )
    over_preceding = f"OVER ({_THROTTLE_KEY_WINDOW} {_PRECEDING_ROWS_FRAME})"
    return (
        buckets.join(end_states, _BUCKET_KEYS, "left")
        .join(cooldowns, list(THROTTLE_KEY_SCHEMA), "left")
        .selectExpr(
            *_BUCKET_KEYS,
            f"coalesce(max(leaves_micros) {over_preceding}, notified_micros) AS notified_micros",
            f"coalesce(sum(n_alerts) {over_preceding}, 0) + coalesce(n_unreported, 0) AS n_unreported",
        )
    )


def _get_candidate_end_states(
    alerts_by_time: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Map each possible first notification in a bucket (``micros``) to the resulting last one (``leaves_micros``).

    Only alerts up to one cooldown into the bucket can be first. Consecutive candidates with the same end state are
    deduplicated, keeping the last.
    """

    def summarize_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("micros")
        times = bucket["micros"].to_numpy()
        next_due = np.searchsorted(times, times + cooldown_micros)
        last_due = np.arange(min(next_due[0] + 1, len(times)))
        while (has_next := next_due[last_due] < len(times)).any():
            last_due = np.where(has_next, next_due[last_due], last_due)
        distinct_indices = np.flatnonzero(np.diff(last_due, append=-1))
        return bucket.take(distinct_indices).append_column(
            "leaves_micros", pa.array(times[last_due[distinct_indices]])
        )

    schema = to_ddl(
        {
            **THROTTLE_KEY_SCHEMA,
            **dict.fromkeys(("stretch_no", "micros", "leaves_micros"), "bigint"),
        }
    )
    return (
        alerts_by_time.select(*_BUCKET_KEYS, "micros")
        .groupBy(_BUCKET_KEYS)
        .applyInArrow(summarize_bucket, schema)
    )


def filter_by_cooldown(
    candidates: DataFrame, keys: list[str], cooldown_micros: int
) -> DataFrame:
    """For each key, keep the rows whose ``micros`` is at least one cooldown after the last notification.

    The last notification time starts at ``notified_micros`` and advances to each kept row's ``leaves_micros``.
    A task holds only one Arrow batch in memory at a time.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_notified = _NEVER_NOTIFIED
        for batch in filter(len, batches):
            is_first = batch["is_first"].to_numpy(zero_copy_only=False)
            cooldown_starts = batch["leaves_micros"].to_numpy()
            key_ids = np.cumsum(is_first) - is_first[0]
            notified_micros = (
                batch["notified_micros"]
                .fill_null(_NEVER_NOTIFIED)
                .to_numpy()[np.unique(key_ids, return_index=True)[1]]
            )
            if not is_first[0]:
                notified_micros[0] = last_notified
            due_indices = _find_due_rows(
                key_ids,
                batch["micros"].to_numpy(),
                cooldown_starts + cooldown_micros,
                notified_micros + cooldown_micros,
            )
            last_notified = (
                cooldown_starts[due_indices[-1]]
                if len(due_indices) and key_ids[due_indices[-1]] == key_ids[-1]
                else notified_micros[-1]
            )
            yield batch.take(due_indices)

    with_first_flag = extend(
        candidates,
        is_first=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY micros) = 1",
    )
    return with_first_flag.sortWithinPartitions(*keys, "micros").mapInArrow(
        filter_batches, with_first_flag.schema.toNullable()
    )


def _find_due_rows(
    key_ids: np.ndarray,
    times: np.ndarray,
    cooldown_ends: np.ndarray,
    initial_cooldown_ends: np.ndarray,
) -> np.ndarray:
    """Return the indices of the rows due for notification, vectorized across all keys.

    A binary search links each row to the first row after its cooldown. The links are followed from each key's initial
    cooldown by pointer jumping, which doubles the distance covered on every iteration.
    """
    unique_times = np.unique(times)
    sort_keys = key_ids * (len(unique_times) + 1) + np.searchsorted(unique_times, times)
    padded_key_ids = np.append(key_ids, -1)

    def find_first_at_or_after(key_id: np.ndarray, time: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(
            sort_keys,
            key_id * (len(unique_times) + 1) + np.searchsorted(unique_times, time),
        )
        return np.where(padded_key_ids[indices] == key_id, indices, len(times))

    links = np.append(find_first_at_or_after(key_ids, cooldown_ends), len(times))
    due_indices = np.empty(0, np.int64)
    frontier = find_first_at_or_after(
        np.arange(len(initial_cooldown_ends)), initial_cooldown_ends
    )
    while len(frontier := frontier[frontier < len(times)]):
        due_indices = np.concatenate([due_indices, frontier])
        frontier, links = links[due_indices], links[links]
    return np.sort(due_indices)
