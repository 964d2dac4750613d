"""Fraud patterns that the ten rules miss because they span windows, cards or tables. Invalid rows are excluded."""

from pyspark.sql import DataFrame

from cardwarden.config import BY_ARRIVAL, DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.clock import (
    ARRIVAL_DAY,
    HOUR,
    MICROS_PER_SECOND,
    interval_number,
)
from cardwarden.functions.columns import all_matches, extend, aliased_columns, struct_of
from cardwarden.functions.geo import (
    HAS_POSITION,
    COORDINATES_IN_RANGE,
    chebyshev_degrees,
    haversine_km,
)
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.sequences import Sequences
from cardwarden.schemas import HISTORY_SCHEMA


def sliding_bursts(
    transactions: DataFrame,
    window_seconds: int = BY_ARRIVAL.seconds,
    min_rows: int = DEFAULT_THRESHOLDS.freq_rows,
) -> DataFrame:
    """Find rows that end a sliding-window burst of ``min_rows``, and flag those that tumbling windows ``missed``.

    A timestamp's trailing count is the current window's rows up to that offset, plus the previous window's rows after
    it. Both are running sums over counts per timestamp, so partition size is bounded by timestamp resolution rather
    than transaction volume.
    """
    valid = valid_transactions(transactions)
    timestamp_counts = valid.groupBy("card_id", "arrived_at").count()
    window_no = interval_number("arrived_at", window_seconds)
    current_entry = struct_of(window_no=window_no, own="count", lent="0L")
    carryover_entry = struct_of(window_no=f"{window_no} + 1", own="0L", lent="count")
    exploded = timestamp_counts.selectExpr(
        "card_id", "arrived_at", f"inline(array({current_entry}, {carryover_entry}))"
    )
    window = "PARTITION BY card_id, window_no"
    by_offset = f"{window} ORDER BY pmod(unix_micros(arrived_at), {window_seconds * MICROS_PER_SECOND})"
    counts = extend(
        exploded,
        n_trailing=f"sum(own - lent) OVER ({by_offset}) + sum(lent) OVER ({window})",
        n_window=f"sum(own) OVER ({window})",
    )
    bursts = counts.filter(f"own > 0 AND n_trailing >= {min_rows}")
    return salted_lookup_join(
        valid, bursts, ["card_id", "arrived_at"], spread_by="seq", like=transactions
    ).selectExpr(
        "seq", "card_id", "n_trailing", "n_window", f"n_window < {min_rows} AS missed"
    )


def impossible_travel(
    transactions: DataFrame, min_km: float = 100, max_speed_kmh: float = 1000
) -> DataFrame:
    """Find transactions that imply an impossible travel speed from the card's previous one, by event time."""
    geolocated = valid_transactions(transactions).filter(
        f"{HAS_POSITION} AND {COORDINATES_IN_RANGE}"
    )
    by_card = Sequences.per_key(
        geolocated, ["card_id"], ["transaction_time", "seq"], like=transactions
    )
    pairs = by_card.with_previous(
        "seq", "location_1", "location_2", "transaction_time"
    ).rows.select(
        "seq",
        "card_id",
        *aliased_columns(
            previous_seq="previous.seq",
            distance_km=haversine_km("previous.location_1", "previous.location_2"),
            gap_ms="transaction_time - previous.transaction_time",
        ),
    )
    return pairs.filter(
        f"distance_km > {min_km}D AND distance_km * {HOUR * 1000} > {max_speed_kmh}D * gap_ms"
    )


def cross_card_conflicts(
    transactions: DataFrame,
    max_gap_seconds: int = 60,
    min_degrees: float = DEFAULT_THRESHOLDS.jump_degrees,
) -> DataFrame:
    """Find transactions far from one that the same cardholder made shortly before with another card.

    Each row is compared with the last row before the latest card switch, which is forward-filled to avoid a lookup.
    """
    geolocated = valid_transactions(transactions).filter(HAS_POSITION)
    by_holder = Sequences.per_key(
        geolocated, ["user_id"], ["arrived_at", "seq"], like=transactions
    )
    paired = by_holder.with_previous(
        "arrived_at", "seq", "card_id", "location_1", "location_2"
    ).with_running("max", partner="IF(previous.card_id != card_id, previous, NULL)")
    recent = paired.rows.filter(
        f"unix_micros(arrived_at) - unix_micros(partner.arrived_at) <= {max_gap_seconds * MICROS_PER_SECOND}"
    )
    return recent.selectExpr(
        "seq",
        "user_id",
        "card_id",
        "partner.seq AS other_seq",
        "partner.card_id AS other_card_id",
        f"{chebyshev_degrees('partner.location_1', 'partner.location_2')} AS degrees_apart",
    ).filter(f"degrees_apart > {min_degrees}D")


def daily_limit_overruns(transactions: DataFrame) -> DataFrame:
    """Find days when a card's running total exceeds its limit. ``split_only`` is true if no single payment did."""
    dated = extend(transactions, arrival_day=ARRIVAL_DAY)
    payments = extend(
        valid_transactions(dated), amount=f"CAST(amount AS {HISTORY_SCHEMA['amount']})"
    )
    by_card_day = Sequences.per_key(
        payments, ["card_id", "arrival_day"], ["seq"], like=dated
    )
    crossing_seq = "IF(spent > card_limit, seq, NULL)"
    return (
        by_card_day.with_running("sum", spent="amount")
        .rows.groupBy("card_id", "arrival_day")
        .agg(
            *aliased_columns(
                crossing_seq=f"min({crossing_seq})",
                crossing_total=f"CAST(min_by(spent, {crossing_seq}) AS DECIMAL(38,2))",
                day_total="CAST(sum(amount) AS DECIMAL(38,2))",
                split_only="NOT bool_or(amount > card_limit)",
            )
        )
        .filter("crossing_seq IS NOT NULL")
    )


def limit_periods(transactions: DataFrame) -> DataFrame:
    """Build each card's limit history (SCD Type 2) from runs of consecutive transactions with the same limit."""
    is_period_start = "previous.card_limit IS DISTINCT FROM card_limit"
    rows = (
        Sequences.per_key(
            valid_transactions(transactions), ["card_id"], ["seq"], like=transactions
        )
        .with_previous("card_limit")
        .with_running("sum", period_no=f"int({is_period_start})")
        .rows
    )
    # Duplicate each period's first row into the previous period to supply that period's valid_to.
    rows = extend(
        rows,
        is_own=f"explode(IF({is_period_start} AND period_no > 1, array(true, false), array(true)))",
    )
    rows = extend(rows, period_no="period_no - int(NOT is_own)")
    return rows.groupBy("card_id", "period_no").agg(
        *aliased_columns(
            card_limit="max(card_limit) FILTER (WHERE is_own)",
            previous_limit=f"max(previous.card_limit) FILTER (WHERE is_own AND {is_period_start})",
            valid_from=f"max(arrived_at) FILTER (WHERE is_own AND {is_period_start})",
            valid_to="max(arrived_at) FILTER (WHERE NOT is_own)",
            n_rows="count_if(is_own)",
            max_amount="max(amount) FILTER (WHERE is_own)",
        )
    )


def registry_mismatches(
    transactions: DataFrame,
    cards: DataFrame,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check transactions against the card and cardholder records, returning one row per mismatch."""
    registry = salted_lookup_join(
        cards, holders, ["user_id"], spread_by="card_id", how="left"
    ).selectExpr(
        "card_id",
        "user_id AS holder_id",
        "card_limit AS recorded_limit",
        "base_location_1",
        "base_location_2",
    )
    home_distance = chebyshev_degrees("base_location_1", "base_location_2")
    checks = {
        "unknown_card": "holder_id IS NULL",
        "wrong_holder": "user_id != holder_id",
        "limit_above_record": "card_limit > recorded_limit",
        "far_from_home": "base_location_1 IS NOT NULL AND base_location_2 IS NOT NULL"
        f" AND {home_distance} > {thresholds.fill('{geo_degrees}')}",
    }
    valid = valid_transactions(transactions)
    enriched = salted_lookup_join(
        valid, registry, ["card_id"], spread_by="seq", how="left", like=transactions
    )
    return enriched.selectExpr(
        "seq", f"explode({all_matches(checks)}) AS problem", "card_id"
    )
