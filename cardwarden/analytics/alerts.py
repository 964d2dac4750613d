"""Alert reports for dashboards and analysts. A verdict is an alert only if its anomaly flag is exactly 'Y'."""

from pyspark.sql import DataFrame

from cardwarden.functions.clock import ARRIVAL_DAY, MICROS_PER_SECOND, interval_number
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.functions.geo import HAS_POSITION
from cardwarden.functions.numbers import uniform
from cardwarden.operators.profiles import IS_ALERT
from cardwarden.operators.rules import NORMAL_LABEL
from cardwarden.plans.reshape import top_n_per_group
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences
from cardwarden.plans.sizes import broadcast_if_small

RAISES_ALERT = "anomaly = 'Y'"

# The plot series for a verdict. NULL for an alert that has the normal label.
SERIES_LABEL = (
    f"IF({RAISES_ALERT}, nullif(anomaly_name, '{NORMAL_LABEL}'), '{NORMAL_LABEL}')"
)


def add_plot_series(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the monitoring plot's points, each with the name, colour and point count of its series."""
    points = materialize(
        verdicts.selectExpr(
            "seq", f"{SERIES_LABEL} AS series", "transaction_time", "amount"
        ),
        "points",
    )
    series_counts = points.groupBy("series").agg(*aliased_columns(n_points="count(*)"))
    legend = materialize(
        labels.withColumnRenamed("anomaly_name", "series").join(
            series_counts, "series"
        ),
        "legend",
    )
    return points.join(broadcast_if_small(legend), "series").select(
        "seq",
        "series",
        "display_name",
        "colour",
        "transaction_time",
        "amount",
        "n_points",
    )


def sample_per_label(verdicts: DataFrame, seed: int, per_label: int = 500) -> DataFrame:
    """Return a reproducible uniform sample stratified by label, so that rare labels stay visible."""
    points = materialize(
        verdicts.select("seq", "anomaly_name", "transaction_time", "amount"), "points"
    )
    sampled = top_n_per_group(
        extend(points, draw=uniform(seed, "seq")),
        ["anomaly_name"],
        "draw, seq",
        per_label,
        "seq",
    )
    label_counts = points.groupBy("anomaly_name").agg(
        *aliased_columns(n_total="count(*)")
    )
    return sampled.join(label_counts, "anomaly_name").select(*points.columns, "n_total")


def number_alerts(verdicts: DataFrame) -> DataFrame:
    """Number the alerts in arrival order, overall and per label, and count the non-alert verdicts before each."""
    log = materialize(
        verdicts.selectExpr("seq", "anomaly_name", f"{RAISES_ALERT} AS is_alert"), "log"
    )
    ordered = Sequences.whole(log, ["seq"])
    overall = ordered.with_running(
        "sum", alert_no="int(is_alert)", normal_so_far="int(NOT is_alert)"
    )
    per_label = Sequences.per_key(
        log.filter("is_alert"), ["anomaly_name"], ["seq"]
    ).with_running("sum", label_no="1")
    return (
        overall.rows.filter("is_alert")
        .join(per_label.rows.select("seq", "label_no"), "seq")
        .select("seq", "anomaly_name", "alert_no", "label_no", "normal_so_far")
    )


def alert_rollup(verdicts: DataFrame) -> DataFrame:
    """Aggregate alert metrics by day and label, with subtotals. Pre-aggregates per card to limit the cube's fan-out."""
    per_card = (
        extend(verdicts, arrival_day=f"string({ARRIVAL_DAY})")
        .groupBy("arrival_day", "anomaly_name", "card_id")
        .agg(
            *aliased_columns(
                n="count(*)",
                alerts=f"count_if({RAISES_ALERT})",
                money=f"sum(IF({RAISES_ALERT}, amount, 0))",
            )
        )
    )
    totals = per_card.cube("arrival_day", "anomaly_name").agg(
        *aliased_columns(
            level="array('day_label', 'day', 'label', 'total')[int(grouping_id())]",
            n_verdicts="sum(n)",
            n_alerts="sum(alerts)",
            n_cards="count(DISTINCT card_id)",
            alert_amount="sum(money)",
        )
    )
    return totals.fillna("all", ["arrival_day", "anomaly_name"]).selectExpr(
        "level",
        "arrival_day",
        "anomaly_name",
        "n_verdicts",
        "n_alerts",
        "n_cards",
        "n_alerts / n_verdicts AS alert_rate",
        "alert_amount",
    )


def top_alerted_cards(verdicts: DataFrame, per_label: int = 10) -> DataFrame:
    """Return the cards with the most alerts for each label, breaking ties by ascending card ID."""
    agg_exprs = {
        "n_alerts": "count(*)",
        "max_amount": "max(amount)",
        "last_alert_at": "max(arrived_at)",
    }
    cards = (
        verdicts.filter(RAISES_ALERT)
        .groupBy("anomaly_name", "card_id")
        .agg(*aliased_columns(**agg_exprs))
    )
    # Spark pushes the rank limit down into each task, before the shuffle.
    ranked = extend(
        cards,
        rank_no="row_number() OVER (PARTITION BY anomaly_name ORDER BY n_alerts DESC, card_id)",
    )
    return ranked.filter(f"rank_no <= {per_label}").select(
        "anomaly_name", "rank_no", "card_id", *agg_exprs
    )


def sessionize_alerts(verdicts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each card's alerts into cases, which end when no alert follows within ``gap_minutes``.

    Alerts within one time bucket of that length always share a case. They are pre-aggregated, so the per-card window
    sorts only one row per bucket and label.
    """
    gap_seconds = gap_minutes * 60
    buckets = (
        extend(
            verdicts.filter(RAISES_ALERT),
            interval_no=interval_number("arrived_at", gap_seconds),
        )
        .groupBy("card_id", "interval_no", "anomaly_name")
        .agg(
            *aliased_columns(
                opener="min(struct(arrived_at, seq, anomaly_name))",
                last_at="max(arrived_at)",
                n_alerts="count(*)",
                max_amount="max(amount)",
            )
        )
    )
    card_window = "PARTITION BY card_id ORDER BY opener"
    previous_alert_at = f"max(last_at) OVER ({card_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    buckets = extend(
        buckets,
        pause=f"unix_micros(opener.arrived_at) - unix_micros({previous_alert_at})",
    )
    is_new_case = f"pause > {gap_seconds * MICROS_PER_SECOND}"
    buckets = extend(
        buckets,
        case_no=f"count_if({is_new_case}) OVER ({card_window} ROWS UNBOUNDED PRECEDING)",
    )
    cases = buckets.groupBy("card_id", "case_no").agg(
        *aliased_columns(
            case_id="min(opener).seq",
            opened_at="min(opener).arrived_at",
            last_alert_at="max(last_at)",
            n_alerts="sum(n_alerts)",
            max_amount="max(max_amount)",
            first_label="min(opener).anomaly_name",
            n_labels="count(DISTINCT anomaly_name)",
        )
    )
    return cases.select(
        "case_id",
        "card_id",
        "opened_at",
        "last_alert_at",
        "n_alerts",
        "max_amount",
        "first_label",
        "n_labels",
    )


def holder_exposure(
    history: DataFrame, cards: DataFrame, holders: DataFrame
) -> DataFrame:
    """Aggregate alert counts and flagged amounts for each cardholder across their registered cards."""
    per_card = history.groupBy("card_id").agg(
        *aliased_columns(
            n="count(*)",
            alerts=f"count_if({IS_ALERT})",
            money=f"sum(amount) FILTER (WHERE {IS_ALERT})",
        )
    )
    agg_exprs = {
        "n_cards": "count(*)",
        "n_rows": "sum(n)",
        "n_alerts": "sum(alerts)",
        "n_alerted_cards": "count_if(alerts > 0)",
        "alert_amount": "CAST(sum(money) AS DECIMAL(38,2))",
    }
    per_holder = (
        cards.join(per_card, "card_id", "left")
        .groupBy("user_id")
        .agg(*aliased_columns(**agg_exprs))
    )
    return holders.join(per_holder, "user_id", "left").selectExpr(
        "user_id",
        *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs),
        "try_divide(n_alerts, n_rows) AS alert_rate",
    )


def alert_grid(history: DataFrame) -> DataFrame:
    """Compute alert rates on a one-degree grid. ``lift`` is a cell's rate divided by the overall rate."""
    geolocated = history.filter(HAS_POSITION)
    overall_rate = geolocated.selectExpr(
        f"try_divide(count_if({IS_ALERT}), count(*))"
    ).scalar()
    cells = geolocated.groupBy(
        *aliased_columns(
            cell_1="int(floor(location_1))", cell_2="int(floor(location_2))"
        )
    ).agg(
        *aliased_columns(
            n_rows="count(*)",
            n_alerts=f"count_if({IS_ALERT})",
            n_alerted_cards=f"count(DISTINCT IF({IS_ALERT}, card_id, NULL))",
        )
    )
    cell_rates = extend(cells, alert_rate="n_alerts / n_rows").withColumn(
        "overall_rate", overall_rate
    )
    return extend(cell_rates, lift="try_divide(alert_rate, overall_rate)").drop(
        "overall_rate"
    )
