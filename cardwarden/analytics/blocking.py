"""Backtest of blocking cards after an alert: fraud prevented versus legitimate transactions declined."""

from pyspark.sql import DataFrame

from cardwarden.config import BY_ARRIVAL
from cardwarden.functions.clock import HOUR, MICROS_PER_SECOND
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.reviews import get_review_outcomes
from cardwarden.operators.throttle import filter_by_cooldown
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences

_DECIMAL_AMOUNT = "CAST(amount AS decimal(15,2))"
_DECLINED_AGGREGATES = {
    "n_declined": "count(*)",
    "n_fraud": "count_if(is_fraud)",
    "n_honest": "count_if(NOT is_fraud)",
    "fraud_amount": f"sum(IF(is_fraud, {_DECIMAL_AMOUNT}, 0))",
    "honest_amount": f"sum(IF(NOT is_fraud, {_DECIMAL_AMOUNT}, 0))",
}


def block_backtest(
    verdicts: DataFrame,
    reviews: DataFrame,
    block_seconds: int = HOUR,
    window_seconds: int = BY_ARRIVAL.seconds,
) -> DataFrame:
    """Count the blocks each label would trigger and the transactions they would decline, by review outcome.

    A window with an alert starts a block at its end, under the label of its first alert, unless it is declined itself.
    Windows that start within a block are declined in full. Windows are pre-aggregated to one row each before sorting,
    so the number of rows per card is bounded by the time range.
    """
    scored = verdicts.select(
        "seq", "card_id", "window_start", "amount", "anomaly_name", "anomaly"
    )
    scored = extend(
        scored.join(get_review_outcomes(reviews), "seq", "left"),
        micros="unix_micros(window_start)",
    )
    windows = scored.groupBy("card_id", "micros")
    first_label = "min_by(anomaly_name, seq) FILTER (WHERE anomaly = 'Y')"
    windows = materialize(
        windows.agg(*aliased_columns(anomaly_name=first_label, **_DECLINED_AGGREGATES)),
        "windows",
    )

    cooldown_micros = (window_seconds + block_seconds) * MICROS_PER_SECOND
    alerted = windows.filter("anomaly_name IS NOT NULL").select("card_id", "micros")
    block_starts = filter_by_cooldown(
        extend(alerted, leaves_micros="micros", notified_micros="bigint(NULL)"),
        ["card_id"],
        cooldown_micros,
    )
    marked = windows.join(
        block_starts.selectExpr("card_id", "micros", "true AS starts"),
        ["card_id", "micros"],
        "left",
    )
    timeline = Sequences.per_key(materialize(marked, "blocks"), ["card_id"], ["micros"])
    with_block = timeline.with_running(
        "max", block="IF(starts, struct(micros, anomaly_name), NULL)"
    ).rows

    agg_exprs = {name: f"sum(IF(starts, 0, {name}))" for name in _DECLINED_AGGREGATES}
    agg_exprs |= {
        name: f"CAST({agg_exprs[name]} AS decimal(38,2))"
        for name in ("fraud_amount", "honest_amount")
    }
    by_label = with_block.filter(f"micros < block.micros + {cooldown_micros}").groupBy(
        *aliased_columns(anomaly_name="block.anomaly_name")
    )
    return by_label.agg(
        *aliased_columns(
            n_blocks="count(starts)", n_cards="count(DISTINCT card_id)", **agg_exprs
        )
    )
