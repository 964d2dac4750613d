"""Compute point-in-time card features as of each payment's arrival, without leaking future data.

No self-join is needed. Each fact becomes events on the card's timeline, taking effect just after one timestamp and
expiring just after another, and each payment reads the running totals at its own position. Hot cards' timelines are
summed in slices, so the work is linear regardless of the number of payments per day. The timeline is several times
larger than the input, so its row count determines the number of tasks that aggregate, sort and join it.
"""

from functools import reduce

from pyspark.sql import DataFrame

from cardwarden.functions.clock import DAY, HOUR, MICROS_PER_SECOND, floor_to
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences
from cardwarden.plans.sizes import get_task_count

_HOUR = HOUR * MICROS_PER_SECOND
_DAY = DAY * MICROS_PER_SECOND
_RUNNING_SUM_COLUMNS = ("n_1h", "n_24h", "amount_24h", "n_cells_24h", "n_known_fraud")
# One event each for arrival, expiry from the 1-hour window and expiry from the 24-hour window.
_EVENTS_PER_PAYMENT = 3
_ORDER = ["micros", "is_event", "seq"]
_DAY_START = floor_to("micros", _DAY)


def point_in_time_features(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each valid transaction, aggregate the same card's payments that arrived strictly earlier.

    ``n_1h`` and ``n_24h`` count payments at most 1 and 24 hours older. Over the 24-hour window, ``amount_24h`` sums the
    amounts to the cent, ``max_amount_24h`` is the maximum, and ``n_cells_24h`` counts distinct one-degree grid cells,
    excluding payments without a location. ``n_known_fraud`` counts payments of any age labelled as fraud at that time.
    """
    spark = transactions.sparkSession
    n_payments = transactions.count()
    payments = extend(
        valid_transactions(transactions), micros="unix_micros(arrived_at)"
    )
    event_dfs = (
        _payment_events(payments),
        _cell_events(payments),
        _fraud_events(payments, reviews),
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )
    events = events.repartition(
        get_task_count(spark, _EVENTS_PER_PAYMENT * n_payments), "card_id", "micros"
    )
    agg_exprs = {name: f"sum({name})" for name in _RUNNING_SUM_COLUMNS} | {
        "entering": "max(entering)",
        "leaving": "max(leaving)",
    }
    events = extend(
        events.groupBy("card_id", "micros").agg(*aliased_columns(**agg_exprs)),
        is_event="1",
        seq="0L",
    )
    query_points = payments.selectExpr("card_id", "micros", "0 AS is_event", "seq")
    timeline = materialize(
        events.unionByName(query_points, allowMissingColumns=True).fillna(
            0, _RUNNING_SUM_COLUMNS
        ),
        "timeline",
    )

    # Expired values cannot be subtracted from a running maximum. Instead, split the 24-hour window at midnight: a forward
    # running maximum covers today's earlier payments, and a backward one covers yesterday's that expire later today.
    forward = Sequences.per_key(timeline, ["card_id"], _ORDER).over_tasks(
        get_task_count(spark, timeline.count())
    )
    forward = forward.with_running(
        "sum", **{f"total_{name}": name for name in _RUNNING_SUM_COLUMNS}
    )
    forward = forward.with_running(
        "max", today=f"struct({_DAY_START} AS day, entering AS amount)"
    )
    reversed_timeline = extend(
        timeline.filter("is_event = 0 OR leaving IS NOT NULL"), day=f"-{_DAY_START}"
    )
    reversed_timeline = extend(
        reversed_timeline, micros="-micros", is_event="-is_event"
    )
    # The backward pass and the join each process two rows per payment.
    n_tasks = get_task_count(spark, 2 * n_payments)
    backward = Sequences.per_key(reversed_timeline, ["card_id"], _ORDER).over_tasks(
        n_tasks
    )
    backward = backward.with_running("max", rest="struct(day, leaving)")
    backward_df = backward.rows.filter("is_event = 0").selectExpr(
        "seq", "rest.leaving AS yesterday"
    )
    forward_df = forward.rows.filter("is_event = 0")
    return (
        forward_df.repartition(n_tasks, "seq")
        .join(backward_df.repartition(n_tasks, "seq"), "seq")
        .selectExpr(
            "seq",
            "card_id",
            "total_n_1h AS n_1h",
            "total_n_24h AS n_24h",
            "CAST(total_amount_24h AS decimal(38,2)) AS amount_24h",
            "greatest(today.amount, yesterday) AS max_amount_24h",
            "total_n_cells_24h AS n_cells_24h",
            "total_n_known_fraud AS n_known_fraud",
        )
    )


def _payment_events(payments: DataFrame) -> DataFrame:
    per_timestamp = payments.groupBy("card_id", "micros").agg(
        *aliased_columns(
            n="count(*)",
            cents="sum(CAST(amount AS decimal(15,2)))",
            largest="max(amount)",
        )
    )
    return per_timestamp.selectExpr(
        "card_id",
        f"""stack(3, micros, n, n, cents, largest, NULL,
                     micros + {_HOUR}, -n, NULL, NULL, NULL, NULL,
                     micros + {_DAY}, NULL, -n, -cents, NULL, largest
        ) AS (micros, n_1h, n_24h, amount_24h, entering, leaving)""",
    )


def _cell_events(payments: DataFrame) -> DataFrame:
    """Emit events that count a cell once, from each calendar day's first visit until 24 hours after its last."""
    cell_day_keys = aliased_columns(
        north="floor(location_1)", east="floor(location_2)", day=_DAY_START
    )
    intervals = payments.filter("location_1 != 0 OR location_2 != 0").groupBy(
        "card_id", *cell_day_keys
    )
    intervals = intervals.agg(
        *aliased_columns(first="min(micros)", until=f"max(micros) + {_DAY}")
    )
    intervals = extend(
        intervals,
        since="greatest(first, lag(until) OVER (PARTITION BY card_id, north, east ORDER BY day))",
    )
    return intervals.selectExpr(
        "card_id", "stack(2, since, 1, until, -1) AS (micros, n_cells_24h)"
    )


def _fraud_events(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Emit an event for each review that changes a payment's outcome to or from fraud."""
    decisions = Sequences.per_key(
        reviews.filter("is_fraud IS NOT NULL"), ["seq"], ["reviewed_at", "review_id"]
    )
    changes = extend(
        decisions.with_previous("is_fraud").rows,
        change="int(is_fraud) - int(previous.is_fraud IS TRUE)",
    )
    joined = salted_lookup_join(
        changes.filter("change != 0"),
        payments,
        ["seq"],
        spread_by="review_id",
        like=reviews,
    )
    return joined.select(
        "card_id",
        *aliased_columns(
            micros="greatest(micros, unix_micros(reviewed_at))", n_known_fraud="change"
        ),
    )
