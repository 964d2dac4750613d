"""Reports that join scored transactions with analyst reviews: detection lag and the review queue."""

from pyspark.sql import DataFrame

from cardwarden.analytics.alerts import RAISES_ALERT
from cardwarden.functions.clock import ARRIVAL_DAY, MICROS_PER_SECOND
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.reviews import with_outcomes
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.reshape import top_n_per_group
from cardwarden.plans.scratch import materialize
from cardwarden.schemas import HISTORY_SCHEMA


def detection_lag(verdicts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the time from each card's first confirmed fraud to its first alert on a confirmed fraud.

    ``amount_before_alert`` is the confirmed fraud that arrived earlier, or all of it if none was ever flagged: the
    loss that blocking the card at that alert would not have prevented.
    """
    confirmed = with_outcomes(verdicts, reviews).filter("is_fraud")
    amount_expr = f"CAST(amount AS {HISTORY_SCHEMA['amount']}) AS amount"
    fraud = materialize(
        confirmed.selectExpr("seq", "card_id", "arrived_at", amount_expr, "anomaly"),
        "fraud",
    )
    first_alerts = (
        fraud.filter(RAISES_ALERT)
        .groupBy("card_id")
        .agg(*aliased_columns(caught_at="min(arrived_at)"))
    )
    is_missed = "caught_at IS NULL OR arrived_at < caught_at"
    agg_columns = aliased_columns(
        n_fraud="count(*)",
        n_flagged=f"count_if({RAISES_ALERT})",
        first_fraud_at="min(arrived_at)",
        first_alert_at="min(caught_at)",
        lag_seconds=f"(unix_micros(min(caught_at)) - unix_micros(min(arrived_at))) DIV {MICROS_PER_SECOND}",
        amount_before_alert=f"CAST(sum(IF({is_missed}, amount, 0)) AS DECIMAL(38,2))",
    )
    return (
        salted_lookup_join(
            fraud, first_alerts, ["card_id"], spread_by="seq", how="left"
        )
        .groupBy("card_id")
        .agg(*agg_columns)
    )


def review_queue(
    verdicts: DataFrame, reviews: DataFrame, per_day: int = 100
) -> DataFrame:
    """Return each day's top ``per_day`` unresolved alerts, ranked by ``expected_loss``.

    Expected loss is the amount times the label's ``fraud_rate`` among resolved alerts. The rate uses Laplace (add-one)
    smoothing, so a label with no reviews has a rate of 0.5.
    """
    alerts = with_outcomes(verdicts.filter(RAISES_ALERT), reviews)
    columns = ["seq", "card_id", "anomaly_name", "amount"]
    alerts = materialize(
        alerts.selectExpr(f"{ARRIVAL_DAY} AS arrival_day", *columns, "is_fraud"),
        "alerts",
    )
    rates = alerts.groupBy("anomaly_name").agg(
        *aliased_columns(fraud_rate="(count_if(is_fraud) + 1) / (count(is_fraud) + 2)")
    )
    unresolved = salted_lookup_join(
        alerts.filter("is_fraud IS NULL"),
        rates,
        ["anomaly_name"],
        spread_by="seq",
        how="left",
    )
    scored = extend(unresolved, expected_loss="fraud_rate * amount")
    queue = top_n_per_group(
        scored, ["arrival_day"], "expected_loss DESC, seq", per_day, spread_by="seq"
    )
    return queue.select(
        "arrival_day", "rank_no", *columns, "fraud_rate", "expected_loss"
    )
