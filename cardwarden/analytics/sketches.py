"""Approximate reports using bounded-size, mergeable sketches that are built before the shuffle."""

from pyspark.sql import DataFrame

from cardwarden.config import WATERMARK_SECONDS
from cardwarden.functions.clock import ARRIVAL_DAY, EVENT_DAY, HOUR, interval_start
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.profiles import IS_ALERT, IS_NORMAL

PERCENTILES = (50, 95, 99)

# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
REGISTER_BITS = 14


def amount_percentiles(history: DataFrame) -> DataFrame:
    """Estimate percentiles of each card's normal amounts, as a baseline that is robust to outliers."""
    by_card = history.filter(f"{IS_NORMAL} AND amount IS NOT NULL").groupBy("card_id")
    summary = by_card.agg(
        *aliased_columns(
            n_rows="count(*)", percentiles=_approx_percentiles_sql("amount")
        )
    )
    return summary.selectExpr("card_id", "n_rows", *_percentile_columns())


def delivery_delays(transactions: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of terminal-to-broker latency, and count rows over the default watermark delay."""
    delays = transactions.select(
        aliased_columns(
            hour_start=interval_start("arrived_at", HOUR),
            delay="unix_micros(arrived_at) / 1000D - transaction_time",
        )
    )
    agg_exprs = {
        "n_rows": "count(*)",
        f"n_over_{WATERMARK_SECONDS}s": f"count_if(delay > {WATERMARK_SECONDS * 1000})",
    }
    summary = delays.groupBy("hour_start").agg(
        *aliased_columns(**agg_exprs, percentiles=_approx_percentiles_sql("delay"))
    )
    return summary.selectExpr("hour_start", *agg_exprs, *_percentile_columns("_ms"))


def approx_alerted_card_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct cards with alerts per day and, by merging daily HLL sketches, over the trailing week."""
    alerts = extend(
        history.filter(f"{IS_ALERT} AND transaction_time IS NOT NULL"), day=EVENT_DAY
    )
    daily_sketches = alerts.groupBy("day").agg(
        *aliased_columns(
            n="count(*)", cards=f"hll_sketch_agg(card_id, {REGISTER_BITS})"
        )
    )
    exploded = extend(
        extend(daily_sketches, days_on="explode(sequence(0, 6))"),
        event_day="date_add(day, days_on)",
    )
    agg_columns = aliased_columns(
        n_alerts="max(IF(days_on = 0, n, NULL))",
        cards_day="max(IF(days_on = 0, hll_sketch_estimate(cards), NULL))",
        cards_week="hll_sketch_estimate(hll_union_agg(cards))",
    )
    return (
        exploded.groupBy("event_day").agg(*agg_columns).filter("n_alerts IS NOT NULL")
    )


def find_heavy_hitters(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the cards with at least ``share`` of each day's rows. Cards below half that share are never returned.

    The frequent-items sketch is sized to keep the count error below ``share / 8`` of the day's rows.
    """
    n_candidates = round(2 / share)
    n_tracked = round(32 / share)
    by_day = extend(
        transactions.filter("card_id IS NOT NULL"), arrival_day=ARRIVAL_DAY
    ).groupBy("arrival_day")
    summary = by_day.agg(
        *aliased_columns(
            day_rows="count(*)",
            frequent=f"approx_top_k(card_id, {n_candidates}, {n_tracked})",
        )
    )
    candidates = summary.selectExpr(
        "arrival_day", "inline(frequent) AS (card_id, est_rows)", "day_rows"
    )
    return candidates.filter(f"est_rows >= {0.75 * share!r}D * day_rows")


def _approx_percentiles_sql(column: str) -> str:
    quantiles = ", ".join(str(percent / 100) for percent in PERCENTILES)
    return f"percentile_approx({column}, array({quantiles}), {RANK_ACCURACY})"


def _percentile_columns(suffix: str = "") -> list[str]:
    return [
        f"percentiles[{index}] AS p{percent}{suffix}"
        for index, percent in enumerate(PERCENTILES)
    ]
