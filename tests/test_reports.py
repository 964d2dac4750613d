"""Boundary tests for each report, using small inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from cardwarden.analytics import (
    alerts,
    baselines,
    casework,
    feed_health,
    networks,
    patterns,
    sketches,
    tuning,
)
from cardwarden.analytics.blocking import block_backtest
from cardwarden.config import Thresholds
from cardwarden.learning.point_in_time import point_in_time_features
from cardwarden.operators import injection, scoring
from cardwarden.operators.messages import decode_verdicts
from cardwarden.operators.profiles import build_card_profiles, aggregate_profile_states
from cardwarden.operators.windows import CardWindows, with_window
from cardwarden.schemas import (
    CARD_SCHEMA,
    CARD_HOLDER_SCHEMA,
    HISTORY_SCHEMA,
    LABEL_SCHEMA,
    MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tests.builders import (
    START_MS,
    timestamp_at,
    collect_dicts,
    make_df,
    make_history_row,
    make_payment,
    make_reviews_df,
    make_verdict_message,
)

HOUR, DAY = 3_600, 86_400
ONE_MICROSECOND = 0.000001


def table(df, *columns: str) -> list[tuple]:
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def make_verdict(
    seq: int,
    seconds: float = 0,
    label: str = "geo",
    flag: str | None = None,
    **overrides,
) -> dict:
    return make_payment(
        seq,
        seconds,
        anomaly_name=label,
        anomaly=flag or "NY"[label != "none"],
        **overrides,
    )


def make_verdicts_df(spark, *rows: dict):
    return with_window(
        make_df(
            spark,
            list(rows),
            {**TRANSACTION_SCHEMA, "anomaly_name": "string", "anomaly": "string"},
        )
    )


def make_history_df(spark, *rows: dict):
    return make_df(spark, list(rows), HISTORY_SCHEMA)


def make_card_windows(spark, *rows: dict) -> CardWindows:
    return CardWindows(make_df(spark, list(rows)))


@pytest.fixture
def monitored(spark):
    """Return two geo alerts on one card and one on another, plus a normal verdict and one with a lowercase flag."""
    non_alerts = make_verdict(2, 1, "none"), make_verdict(3, 2, flag="y")
    rows = (
        make_verdict(1),
        *non_alerts,
        make_verdict(4, DAY - ONE_MICROSECOND),
        make_verdict(5, DAY, card_id=0),
    )
    return make_verdicts_df(spark, *rows)


@pytest.fixture
def usual(spark):
    return build_card_profiles(make_history_df(spark, make_history_row()))


def test_plot_series_uses_label_only_for_uppercase_y_flag(spark, monitored):
    labels_df = make_df(
        spark,
        [{"anomaly_name": name} for name in ("geo", "none", "value")],
        LABEL_SCHEMA,
    )
    points = table(
        alerts.add_plot_series(monitored, labels_df), "seq", "series", "n_points"
    )
    assert points == [
        (1, "geo", 3),
        (2, "none", 2),
        (3, "none", 2),
        (4, "geo", 3),
        (5, "geo", 3),
    ]


def test_stratified_sample_keeps_all_rows_of_rare_label(monitored):
    sample_df = alerts.sample_per_label(monitored, seed=0, per_label=2)
    assert table(sample_df, "anomaly_name", "n_total") == [
        ("geo", 4),
        ("geo", 4),
        ("none", 1),
    ]


def test_alert_numbering_skips_non_alerts(monitored):
    assert table(alerts.number_alerts(monitored)) == [
        (1, "geo", 1, 1, 0),
        (4, "geo", 2, 2, 2),
        (5, "geo", 3, 3, 2),
    ]


def test_rollup_splits_days_at_midnight_and_counts_distinct_cards(monitored):
    rollup_df = alerts.alert_rollup(monitored).filter("level IN ('day', 'total')")
    totals = table(
        rollup_df, "arrival_day", "n_verdicts", "n_alerts", "n_cards", "alert_amount"
    )
    assert totals == [
        ("2025-03-08", 4, 2, 1, 200),
        ("2025-03-09", 1, 1, 1, 100),
        ("all", 5, 3, 2, 300),
    ]


def test_top_alerted_cards_breaks_ties_by_lowest_card_id(monitored):
    assert table(alerts.top_alerted_cards(monitored, 1), "card_id", "n_alerts") == [
        (1, 2)
    ]
    assert table(
        alerts.top_alerted_cards(monitored.filter("seq > 1"), 1), "card_id", "n_alerts"
    ) == [(0, 1)]


def test_alert_session_continues_after_gap_of_exactly_30_minutes(spark):
    verdicts_df = make_verdicts_df(
        spark,
        make_verdict(1, 10),
        make_verdict(2, 1810, "value"),
        make_verdict(3, 3610 + ONE_MICROSECOND),
    )
    assert table(
        alerts.sessionize_alerts(verdicts_df), "case_id", "n_alerts", "n_labels"
    ) == [(1, 2, 2), (3, 1, 1)]


def test_holder_exposure_counts_only_registered_cards(spark):
    history_df = make_history_df(
        spark,
        make_history_row(flag="Y", user_id=2),
        make_history_row(),
        make_history_row(flag="Y", card_id=9),
    )
    cards_df = make_df(
        spark, [{"card_id": 1, "user_id": 1}, {"card_id": 2, "user_id": 1}], CARD_SCHEMA
    )
    holders_df = make_df(spark, [{"user_id": 1}, {"user_id": 2}], CARD_HOLDER_SCHEMA)
    exposure = table(alerts.holder_exposure(history_df, cards_df, holders_df))
    assert exposure == [(1, 2, 2, 1, 1, 100, 0.5), (2, 0, 0, 0, 0, 0, None)]


def test_alert_grid_floors_coordinates_and_skips_missing_locations(spark):
    locations = [("Y", -0.000001, 0.0), ("N", 0.0, 0.5), ("Y", 0.0, 0.0)]
    rows = (
        make_history_row(0, flag, location_1=lat, location_2=lon)
        for flag, lat, lon in locations
    )
    history_df = make_history_df(spark, *rows)
    assert table(
        alerts.alert_grid(history_df), "cell_1", "cell_2", "n_rows", "lift"
    ) == [(-1, 0, 1, 2), (0, 0, 1, 0)]


def test_gaps_skip_alerts_and_are_zero_for_equal_timestamps(spark):
    history_df = make_history_df(
        spark,
        make_history_row(0),
        make_history_row(1, "Y"),
        make_history_row(2),
        make_history_row(2),
    )
    assert table(baselines.compute_transaction_gaps(history_df), "gap_ms") == [
        (0,),
        (2000,),
    ]


def test_daily_profile_includes_end_of_day_and_forward_fills_alert_only_days(spark):
    history_df = make_history_df(
        spark,
        make_history_row(-0.001, amount=10.0),
        make_history_row(0, amount=30.0),
        make_history_row(DAY, "Y"),
    )
    daily_profiles = table(
        baselines.profiles_by_day(history_df), "event_day", "n_normal", "avg_amount"
    )
    assert daily_profiles == [
        (date(2025, 3, 7), 1, 10),
        (date(2025, 3, 8), 2, 20),
        (date(2025, 3, 9), 2, 20),
    ]


def test_drift_of_exactly_two_degrees_is_not_flagged_as_moved(spark):
    baseline_rows = [make_history_row(-7 * DAY, card_id=card_id) for card_id in (1, 2)]
    recent_rows = [
        make_history_row(0, "Y", location_1=52.0),
        make_history_row(0, card_id=2, location_1=52.000001),
    ]
    drift_df = baselines.profile_drift(
        make_history_df(spark, *baseline_rows, *recent_rows)
    )
    assert table(drift_df, "card_id", "n_baseline", "n_recent", "has_moved") == [
        (1, 1, 1, False),
        (2, 1, 1, True),
    ]


def make_relocation_history(card_id: int, alert_hours: list[float]) -> list[dict]:
    alert_rows = (
        make_history_row(hour * HOUR, "Y", card_id=card_id, location_1=10.0)
        for hour in alert_hours
    )
    return [make_history_row(0, card_id=card_id), *alert_rows]


def test_lockout_requires_five_alerts_spanning_24_hours_after_last_normal_row(spark):
    rows = (
        make_relocation_history(1, [1, 2, 3, 4, 25])
        + make_relocation_history(2, [1, 2, 3, 4, 24.999])
        + make_relocation_history(3, [0, 2, 3, 4, 26])
    )
    locked_out_df = baselines.locked_out_cards(make_history_df(spark, *rows))
    assert table(locked_out_df, "card_id", "n_alerts", "streak_loc1") == [(1, 5, 10)]


def test_profile_reset_clears_new_location_and_flags_old_location(spark):
    payments_df = make_df(
        spark,
        [
            make_payment(1, 0, location_1=10.0),
            make_payment(2, 20, location_1=12.0),
            make_payment(3, 40),
        ],
    )
    effect_df = baselines.simulate_profile_reset(
        payments_df,
        make_history_df(spark, *make_relocation_history(1, [1, 2, 3, 4, 25])),
    )
    assert table(effect_df) == [(1, 50, 20, 10, 20, 3, 2, 1)]


def test_outlier_trimming_repeats_until_no_amount_exceeds_five_times_mean(spark):
    rows_with_outliers = [
        make_history_row(amount=amount) for amount in [1.0] * 9 + [20.0, 1000.0]
    ]
    boundary_rows = [
        make_history_row(card_id=2, amount=amount) for amount in [1.0] * 9 + [9.0]
    ]
    history_df = make_history_df(
        spark,
        *rows_with_outliers,
        *boundary_rows,
        make_history_row(flag="Y", amount=500.0),
    )
    trimmed_profiles = table(
        baselines.robust_profiles(history_df),
        "card_id",
        "n_kept",
        "n_rounds",
        "robust_amount",
    )
    assert trimmed_profiles == [(1, 9, 2, 1), (2, 10, 0, 1.8)]
    assert table(baselines.find_history_outliers(history_df), "amount") == [
        (20,),
        (1000,),
    ]


def test_detection_lag_counts_only_confirmed_fraud_before_first_alert(spark):
    undetected_fraud = make_verdict(5, 0, "none", card_id=2)
    rows = (
        make_verdict(1, 0, "none"),
        make_verdict(2, 5),
        make_verdict(3, 9.9),
        make_verdict(4, 9.9, "none"),
        undetected_fraud,
    )
    reviews_df = make_reviews_df(
        spark, *((seq, 60, True) for seq in range(1, 6)), (2, 61, False)
    )
    lags = table(casework.detection_lag(make_verdicts_df(spark, *rows), reviews_df))
    assert lags == [
        (1, 3, 1, timestamp_at(0), timestamp_at(9.9), 9, 100),
        (2, 1, 0, timestamp_at(0), None, None, 100),
    ]


def test_review_queue_weights_amounts_by_smoothed_fraud_rate(spark):
    rows = (
        make_verdict(1),
        make_verdict(2),
        make_verdict(3, amount=80.0),
        make_verdict(4, 0, "value", amount=120.0),
        make_verdict(5, 0, "value"),
    )
    reviews_df = make_reviews_df(spark, (1, 60, True), (2, 60, True), (3, 60, None))
    queue_df = casework.review_queue(
        make_verdicts_df(spark, *rows, make_verdict(6, 0, "none", amount=900.0)),
        reviews_df,
        per_day=2,
    )
    assert table(queue_df, "rank_no", "seq", "fraud_rate", "expected_loss") == [
        (1, 3, 0.75, 60),
        (2, 4, 0.5, 60),
    ]


def test_card_block_starts_at_window_end_and_is_not_extended(spark):
    first_window_rows = (
        make_verdict(2, 1, "value"),
        make_verdict(1, 2),
        make_verdict(3, 9, "none"),
    )
    declined_rows = make_verdict(4, 10, "none", amount=1.005), make_verdict(
        5, 3610 - ONE_MICROSECOND, "value", amount=-5.0
    )
    verdicts_df = make_verdicts_df(
        spark, *first_window_rows, *declined_rows, make_verdict(6, 3610, "value")
    )
    result_df = block_backtest(
        verdicts_df,
        make_reviews_df(spark, (3, DAY, True), (4, DAY, True), (5, DAY, False)),
    )
    assert table(result_df) == [
        ("geo", 1, 1, 2, 1, 1, Decimal("1.01"), -5),
        ("value", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_transaction_exactly_five_seconds_behind_is_not_late(spark):
    payments_df = make_df(
        spark,
        [
            make_payment(1, 10),
            make_payment(2, 5),
            make_payment(3, 4.5),
            make_payment(4, 99, amount=None),
            make_payment(5, 10),
        ],
    )
    assert table(feed_health.late_transactions(payments_df)) == [
        (3, 1, START_MS + 5000, 500)
    ]


def test_counter_gaps_reports_missing_and_duplicate_ranges(spark):
    events_df = make_df(
        spark,
        [{"test_data": value} for value in (1, 2, 2, 3, 3, 6, 6, None)],
        {"test_data": "int"},
    )
    gaps = table(feed_health.counter_gaps(events_df))
    assert gaps == [
        ("lost", 4, 5, 2, 0),
        ("repeated", 2, 3, 2, 4),
        ("repeated", 6, 6, 1, 2),
    ]


def published(spark, *cases: tuple):
    messages = [
        make_verdict_message(
            make_payment(seq, amount=10.0), f"{rule}_anomaly_flag", **evidence
        )
        for seq, (rule, evidence, _) in enumerate(cases)
    ]
    return decode_verdicts(make_df(spark, messages, MESSAGE_SCHEMA))


def test_audit_reports_each_verdict_format_violation(spark):
    cases = [
        ("value", {"avg_amount": 0}, None),
        ("value", {"avg_amount": 1, "flag": "N"}, "wrong_flag"),
        ("geo", {"avg_loc1": 1}, "missing_evidence"),
        ("value", {"avg_amount": 1, "count": 1}, "surplus_evidence"),
        ("Value", {}, "unknown_label"),
    ]
    problems = table(
        feed_health.audit_verdicts(published(spark, *cases)), "seq", "problem"
    )
    assert problems == [
        (seq, problem) for seq, (_, _, problem) in enumerate(cases) if problem
    ]


def test_alert_is_inherited_only_if_another_row_could_trigger_rule(spark):
    base_evidence = {"avg_amount": 1, "count": 4}
    cases = [
        (
            "identical",
            {**base_evidence, "amounts_window": [10, 20, 30]},
            "contradicted",
        ),
        (
            "identical",
            {**base_evidence, "amounts_window": [20, 20, 20, 10]},
            "inherited",
        ),
        ("identical", {**base_evidence, "amounts_window": [10, 10, 10]}, "confirmed"),
        ("value", {"avg_amount": 0}, "contradicted"),
        ("value", {"avg_amount": 2}, "inherited"),
        ("value", {"avg_amount": 1.99}, "confirmed"),
        ("value", {}, "unverifiable"),
        ("geo", {"avg_loc1": 0, "avg_loc2": 20}, "contradicted"),
        ("geo", {"avg_loc1": 48, "avg_loc2": 20}, "inherited"),
        ("limit_change", {"avg_amount": 1, "last_limit": 0}, "contradicted"),
        ("limit_change", {"avg_amount": 1, "last_limit": 1500}, "inherited"),
        ("freq", {"avg_amount": 1, "no_trx": 9}, "contradicted"),
    ]
    statuses = table(
        feed_health.verify_alert_evidence(published(spark, *cases)), "seq", "grounds"
    )
    assert statuses == [(seq, expected) for seq, (_, _, expected) in enumerate(cases)]


def make_alert_history_df(spark, *visits: tuple):
    rows = (
        make_history_row(flag="Y", card_id=card_id, location_1=lat, location_2=lon)
        for card_id, lat, lon in visits
    )
    return make_history_df(spark, *rows)


def test_alert_rings_link_cards_only_through_identical_locations(spark):
    unlinked_visits = [(4, 5.000001, 5.0), (4, 0.0, 0.0), (5, 0.0, 0.0)]
    visits = [
        (3, 1.0, 1.0),
        (2, 1.0, 1.0),
        (2, 5.0, 5.0),
        (1, 5.0, 5.0),
        *unlinked_visits,
    ]
    assert table(networks.alert_rings(make_alert_history_df(spark, *visits))) == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 1),
    ]


def test_hotspots_merge_diagonally_but_not_across_single_card_cells(spark):
    shared_locations = [(1.0, 1.0), (1.5, 0.999999), (2.5, 0.5)]
    visits = [
        (card_id, *location) for card_id in (1, 2) for location in shared_locations
    ] + [(1, 2.0, 0.5)]
    cells = table(
        networks.alert_hotspots(make_alert_history_df(spark, *visits)),
        "cell_1",
        "cell_2",
        "hotspot_1",
        "n_cells",
    )
    assert cells == [(2, 2, 2, 2), (3, 1, 2, 2), (5, 1, 5, 1)]


def test_risk_propagates_to_card_at_same_location(spark):
    payments_df = make_df(
        spark,
        [
            make_payment(1),
            make_payment(2, card_id=2),
            make_payment(3, card_id=3, location_1=7.0),
        ],
    )
    risks_df = networks.propagate_risk(
        payments_df, make_reviews_df(spark, (1, 60, True), (3, 60, True)), steps=1
    )
    assert table(risks_df) == [(1, 1, 1, 0.75), (2, 0, 1, 0.25), (3, 1, 0, 1)]


def test_compromised_locations_require_visits_strictly_before_fraud(spark):
    visits = [
        make_payment(card_id, card_id, card_id=card_id) for card_id in (1, 2, 3, 4)
    ]
    fraud_rows = [
        make_payment(10 + card_id, 3, card_id=card_id, location_1=float(card_id))
        for card_id in (1, 2, 3)
    ]
    reviews_df = make_reviews_df(spark, *((row["seq"], 60, True) for row in fraud_rows))
    locations = table(
        networks.find_compromised_locations(
            make_df(spark, visits + fraud_rows), reviews_df
        )
    )
    assert locations == [(50, 20, 4, 2, 1, timestamp_at(1), timestamp_at(2), 0.5)]


def test_sliding_burst_spans_tumbling_windows_and_excludes_lower_bound(spark):
    payments_df = make_df(
        spark,
        [
            make_payment(1, 5),
            make_payment(2, 9),
            make_payment(3, 15 - ONE_MICROSECOND),
            make_payment(4, 19),
        ],
    )
    assert table(patterns.sliding_bursts(payments_df, min_rows=3)) == [
        (3, 1, 3, 2, True)
    ]


def test_impossible_travel_flags_speeds_above_1000_kmh(spark):
    """One degree of latitude is 111.19 km, which takes 400.3 seconds at 1,000 km/h."""
    rows = [
        make_payment(1, 0),
        make_payment(2, 400, location_1=51.0),
        make_payment(3, 801),
        make_payment(4, 801, location_1=50.8),
    ]
    assert table(
        patterns.impossible_travel(make_df(spark, rows)),
        "seq",
        "previous_seq",
        "gap_ms",
    ) == [(2, 1, 400_000)]


def test_cross_card_conflict_window_is_one_minute_inclusive(spark):
    second_card_visits = [(2, 30, 53.0), (3, 60, 53.5), (4, 60 + ONE_MICROSECOND, 53.5)]
    rows = [
        make_payment(1, 0),
        *(
            make_payment(seq, seconds, card_id=2, location_1=lat)
            for seq, seconds, lat in second_card_visits
        ),
    ]
    assert table(patterns.cross_card_conflicts(make_df(spark, rows))) == [
        (3, 1, 2, 1, 1, 3.5)
    ]


def test_detects_daily_limit_overrun_of_one_cent(spark):
    timed_amounts = [(0, 1000.0), (1, 500.0), (2, 0.01), (3, -10.0), (DAY, 1500.0)]
    payments_df = make_df(
        spark,
        [
            make_payment(seq, seconds, amount=amount)
            for seq, (seconds, amount) in enumerate(timed_amounts)
        ],
    )
    overruns = table(patterns.daily_limit_overruns(payments_df))
    assert overruns == [
        (1, date(2025, 3, 8), 2, Decimal("1500.01"), Decimal("1490.01"), True)
    ]


def test_reverting_to_earlier_limit_starts_new_period(spark):
    payments_df = make_df(
        spark,
        [
            make_payment(seq, seq, card_limit=limit)
            for seq, limit in enumerate([5, 5, 7, 5])
        ],
    )
    periods = table(
        patterns.limit_periods(payments_df),
        "period_no",
        "card_limit",
        "previous_limit",
        "valid_to",
        "n_rows",
    )
    assert periods == [
        (1, 5, None, timestamp_at(2), 2),
        (2, 7, 5, timestamp_at(3), 1),
        (3, 5, 7, None, 1),
    ]


def test_registry_mismatches_exclude_boundary_values(spark):
    cards_df = make_df(
        spark, [{"card_id": 1, "user_id": 1, "card_limit": 1500}], CARD_SCHEMA
    )
    holders_df = make_df(
        spark,
        [{"user_id": 1, "base_location_1": 48.0, "base_location_2": 20.0}],
        CARD_HOLDER_SCHEMA,
    )
    payments_df = make_df(
        spark,
        [
            make_payment(1),
            make_payment(2, card_limit=1501, location_1=50.1, user_id=2),
            make_payment(3, card_id=2),
        ],
    )
    problems = table(
        patterns.registry_mismatches(payments_df, cards_df, holders_df),
        "seq",
        "problem",
    )
    assert problems == [
        (2, "far_from_home"),
        (2, "limit_above_record"),
        (2, "wrong_holder"),
        (3, "unknown_card"),
    ]


def test_sketches_are_exact_on_small_inputs(spark):
    history_df = make_history_df(
        spark, *(make_history_row(amount=float(amount)) for amount in range(1, 101))
    )
    assert table(sketches.amount_percentiles(history_df)) == [(1, 100, 50, 95, 99)]
    alert_history_df = make_history_df(
        spark, *(make_history_row(day * DAY, "Y", card_id=day) for day in (0, 6, 7))
    )
    assert [
        row[1:] for row in table(sketches.approx_alerted_card_counts(alert_history_df))
    ] == [(1, 1, 1), (1, 1, 2), (1, 1, 2)]
    payments_df = make_df(
        spark,
        [
            make_payment(seq, 3 + seq, card_id=seq // 3, transaction_time=START_MS)
            for seq in range(4)
        ],
    )
    assert table(sketches.delivery_delays(payments_df)) == [
        (timestamp_at(0), 4, 1, 4000, 6000, 6000)
    ]
    assert table(sketches.find_heavy_hitters(payments_df, share=0.75)) == [
        (date(2025, 3, 8), 0, 3, 4)
    ]


def test_threshold_sweep_flags_amounts_strictly_above_each_multiple(spark, usual):
    sweep_df = tuning.threshold_sweep(
        make_card_windows(spark, make_payment(1, amount=400.0), make_payment(2)),
        usual,
        {"value": (3, 4)},
    )
    assert table(sweep_df) == [("value", 3, 2, 1), ("value", 4, 0, 0)]


def test_longer_window_detects_burst_split_by_shorter_window(spark, usual):
    payments_df = make_df(
        spark, [make_payment(seq, 3 + seq, amount=0.5) for seq in range(3)]
    )
    sweep = table(tuning.window_size_sweep(payments_df, usual, (5, 10)))
    assert sweep == [(5, "none", 3, 2), (10, "micro_anomaly_flag", 3, 1)]


def test_disabling_sticky_flags_relabels_only_later_row(spark, usual):
    windows = make_card_windows(spark, make_payment(1, amount=501.0), make_payment(2))
    changed_df = tuning.changed_labels(windows, usual, Thresholds(sticky=False))
    assert table(changed_df) == [(2, 1, "value_anomaly_flag", "none")]


def test_feedback_clears_amount_flagged_by_static_profile(spark):
    windows = make_card_windows(
        spark, make_payment(1, 0, amount=500.0), make_payment(2, 10, amount=501.0)
    )
    effect_df = tuning.feedback_effect(
        windows, aggregate_profile_states(make_history_df(spark, make_history_row()))
    )
    assert table(effect_df) == [
        ("none", "none", 1, 1),
        ("value_anomaly_flag", "none", 1, 1),
    ]


def test_rule_overlap_counts_rows_flagged_by_both_rules(spark, usual):
    flags_df = scoring.compute_all_flags(
        make_card_windows(
            spark, make_payment(1, 0, amount=1501.0), make_payment(2, 10, amount=1500.0)
        ),
        usual,
    )
    assert table(tuning.rule_overlap(flags_df).filter("n_both > 0")) == [
        ("limit", "value", 1, 2, 1, 0.5)
    ]


def test_label_precision_ignores_undecided_reviews(spark, monitored):
    reviews_df = make_reviews_df(
        spark, (1, 60, True), (2, 60, True), (3, 60, False), (4, 60, None)
    )
    assert table(tuning.label_precision(monitored, reviews_df)) == [
        ("geo", 4, 2, 1, 0.5, 0.5),
        ("none", 1, 1, 1, 1, 0.5),
    ]


def test_injected_fraud_is_missed_on_card_without_profile(spark, usual):
    rows = [
        make_payment(1, kind="value"),
        make_payment(2, card_id=2, kind="value"),
        make_payment(3, card_id=3, kind="value"),
    ]
    cards_df = make_df(
        spark,
        [{"card_id": card_id, "base_amount": 70} for card_id in (1, 2)],
        CARD_SCHEMA,
    )
    injected_df = injection.plant(
        make_df(spark, rows, {**TRANSACTION_SCHEMA, "kind": "string"}), cards_df
    )
    assert table(tuning.injection_recall(injected_df, usual)) == [
        ("unplanted", "none", 1, 1, True),
        ("value", "none", 1, 0.5, False),
        ("value", "value_anomaly_flag", 1, 0.5, True),
    ]


def test_features_use_inclusive_24_hour_lookback_and_exclude_overturned_fraud(spark):
    initial_rows = [
        make_payment(1, 0, amount=300.005),
        make_payment(2, 0, amount=-1.0, location_1=0.0, location_2=0.0),
    ]
    payments_df = make_df(
        spark,
        [
            *initial_rows,
            make_payment(3, HOUR, location_1=-0.5),
            make_payment(4, DAY),
            make_payment(5, DAY + ONE_MICROSECOND),
        ],
    )
    reviews_df = make_reviews_df(
        spark, (1, HOUR, True), (1, DAY, False), (3, 2 * DAY, True)
    )
    assert table(point_in_time_features(payments_df, reviews_df)) == [
        (1, 1, 0, 0, 0, None, 0, 0),
        (2, 1, 0, 0, 0, None, 0, 0),
        (3, 1, 2, 2, Decimal("299.01"), 300.005, 1, 0),
        (4, 1, 0, 3, Decimal("399.01"), 300.005, 2, 1),
        (5, 1, 1, 2, 200, 100, 2, 0),
    ]
