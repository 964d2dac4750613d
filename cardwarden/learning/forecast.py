"""Forecast hourly alert counts for review queue staffing."""

from pyspark.sql import DataFrame

from cardwarden.functions.clock import EVENT_TIMESTAMP, HOUR, floor_to, interval_number
from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.operators.profiles import IS_ALERT

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def forecast_alerts(history: DataFrame, training_weeks: int = 3) -> DataFrame:
    """Return forecast and actual hourly alert counts for the seven UTC days ending on the day of the latest alert.

    The multiplicative seasonal model is fitted on the preceding weeks: the hour-of-day mean times a day-of-week factor.
    Because alerts are bursty, this pooling is more stable than a separate mean for each hour of the week.
    """
    alerts = history.filter(f"{IS_ALERT} AND transaction_time IS NOT NULL")
    hourly_counts = alerts.groupBy(
        *aliased_columns(hour_no=interval_number(EVENT_TIMESTAMP, HOUR))
    ).agg(*aliased_columns(n_alerts="count(*)"))
    test_start = (
        f"{floor_to('max(hour_no)', HOURS_PER_DAY)} + {HOURS_PER_DAY - HOURS_PER_WEEK}"
    )
    start_offset = -training_weeks * HOURS_PER_WEEK
    hour_spine = (
        hourly_counts.selectExpr(f"{test_start} AS test_start")
        .filter("test_start IS NOT NULL")
        .selectExpr(
            "test_start",
            f"explode(sequence({start_offset}, {HOURS_PER_WEEK - 1})) AS step",
        )
        .selectExpr(
            "test_start + step AS hour_no",
            "step >= 0 AS is_test",
            f"pmod(step, {HOURS_PER_WEEK}) AS in_week",
        )
    )
    series = extend(
        hour_spine.join(hourly_counts, "hour_no", "left").fillna(0, "n_alerts"),
        known="IF(is_test, NULL, n_alerts)",
    )
    hour_window = f"OVER (PARTITION BY in_week % {HOURS_PER_DAY})"
    weekday_window = f"OVER (PARTITION BY in_week DIV {HOURS_PER_DAY})"
    seasonality = extend(series, hour_mean=f"avg(known) {hour_window}")
    seasonality = extend(
        seasonality,
        weekday_factor=f"try_divide(avg(known) {weekday_window}, avg(hour_mean) {weekday_window})",
    )
    return seasonality.filter("is_test").selectExpr(
        f"timestamp_seconds(hour_no * {HOUR}) AS hour_start",
        "n_alerts",
        "coalesce(hour_mean * weekday_factor, 0) AS forecast",
    )
