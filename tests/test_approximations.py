"""Test that sketches and random sampling stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cardwarden.analytics import alerts, sketches
from cardwarden.operators import injection
from cardwarden.queries import history, inputs, monitoring, tuning
from cardwarden.queries.plain_sql import with_dependencies
from cardwarden.schemas import CARD_SCHEMA, TRANSACTION_SCHEMA
from tests.builders import collect_dicts, make_df, make_payment
from tests.compare import run_sql


@pytest.fixture(params=["awkward_data", "larger_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(folder: str, query: str) -> dict:
    """Run a SQL query and return the sorted values of its second column, grouped by its first."""
    groups = defaultdict(list)
    for key, value in zip(
        *(
            column.to_pylist()
            for column in run_sql(folder, with_dependencies(query)).columns
        )
    ):
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_percentiles(estimates, values):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        n_below = bisect_left(values, estimate)
        n_at_or_below = bisect_right(values, estimate)
        assert n_below < n_at_or_below
        assert n_below <= (quantile + 0.01) * len(values) and n_at_or_below >= (
            quantile - 0.01
        ) * len(values)


def test_amount_percentiles(spark, folder):
    amounts = query_grouped_values(
        folder,
        "SELECT card_id, amount FROM dated_history WHERE anomaly_flag = 'N' AND amount NOT NULL",
    )
    result = history.approx_amount_quantiles(spark, folder).collect()
    assert {row.card_id: row.n_rows for row in result} == {
        card_id: len(values) for card_id, values in amounts.items()
    }
    for row in result:
        assert_percentiles(row[2:], amounts[row.card_id])


def test_delivery_delays(spark, folder):
    delay_expr = "epoch_us(arrived_at) / 1000 - transaction_time"
    query = (
        f"SELECT date_trunc('hour', arrived_at), {delay_expr} FROM valid_transactions"
    )
    delays = query_grouped_values(folder, query)
    result = [
        list(row.values())
        for row in collect_dicts(monitoring.approx_delivery_delay(spark, folder))
    ]
    assert len(result) == len(delays)
    for hour, n_rows, n_late, *estimates in result:
        assert (n_rows, n_late) == (
            len(delays[hour]),
            sum(delay > 5000 for delay in delays[hour]),
        )
        assert_percentiles(estimates, delays[hour])


def test_alerted_cards(spark, folder):
    query = "SELECT event_day, card_id FROM dated_history WHERE anomaly_flag = 'Y' AND event_day NOT NULL"
    cards_by_day = query_grouped_values(folder, query)
    result = monitoring.approx_alerted_cards(spark, folder).collect()
    assert {row.event_day: row.n_alerts for row in result} == {
        day: len(card_ids) for day, card_ids in cards_by_day.items()
    }
    for row in result:
        trailing_week_cards = {
            card_id
            for day in cards_by_day
            if 0 <= (row.event_day - day).days < 7
            for card_id in cards_by_day[day]
        }
        assert row.cards_day == pytest.approx(
            len(set(cards_by_day[row.event_day])), rel=0.05, abs=2
        )
        assert row.cards_week == pytest.approx(
            len(trailing_week_cards), rel=0.05, abs=2
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    card_id_expr = "CASE WHEN id % 1000 < 300 THEN -1 WHEN id % 1000 < 310 THEN -2 WHEN id % 1000 < 314 THEN -3 ELSE id END"
    columns = (
        f"IF(id < 500000, {card_id_expr}, NULL) AS card_id",
        "timestamp_seconds(-1) AS arrived_at",
    )
    df = spark.range(500_001).selectExpr(*columns)
    result = sketches.find_heavy_hitters(df).collect()
    assert {(str(row.arrival_day), row.day_rows) for row in result} == {
        ("1969-12-31", 500_000)
    }
    assert {row.card_id: row.est_rows for row in result} == pytest.approx(
        {-1: 150_000, -2: 5_000}, abs=2_500
    )


def test_plot_sample_is_uniform_and_deterministic(spark, folder):
    amounts = query_grouped_values(
        folder, "SELECT anomaly_name, amount FROM source_verdicts"
    )
    sample = sorted(monitoring.plot_sample(spark, folder).collect())
    assert sample == sorted(
        alerts.sample_per_label(
            inputs.verdicts(spark, folder).repartition(3), 42
        ).collect()
    )
    for label, values in amounts.items():
        label_rows = [row for row in sample if row.anomaly_name == label]
        assert len({row.seq for row in label_rows}) == len(label_rows) == min(
            500, len(values)
        ) and label_rows[0].n_total == len(values)
        sampled_amounts = sorted(row.amount for row in label_rows)
        cdf_errors = (
            abs(
                bisect_right(sampled_amounts, x) / len(sampled_amounts)
                - bisect_right(values, x) / len(values)
            )
            for x in values
        )
        assert max(cdf_errors) <= 0.12


def test_anomaly_assignment_matches_rate_skips_warm_up_and_respects_seed(spark, folder):
    assignments = sorted(tuning.inject_select(spark, folder).collect())
    seqs_by_card = query_grouped_values(
        folder, "SELECT card_id, seq FROM valid_transactions"
    )
    eligible = {seq for seqs in seqs_by_card.values() for seq in seqs[20:]}
    assert (
        {row.seq for row in assignments if row.eligible}
        == eligible
        >= {row.seq for row in assignments if row.kind}
    )
    kind_counts = Counter(row.kind for row in assignments if row.kind)
    for count, rate in [
        (kind_counts.total(), 0.06),
        *((kind_counts[kind], 0.006) for kind in injection.ANOMALY_PATTERNS),
    ]:
        assert (
            abs(count - rate * len(eligible)) <= 5 * math.sqrt(rate * len(eligible)) + 3
        )

    def get_assigned_kinds(seed):
        assigned_df = injection.assign_random_anomalies(
            inputs.transactions(spark, folder).repartition(5), seed
        )
        return dict(
            assigned_df.filter("kind IS NOT NULL").select("seq", "kind").collect()
        )

    assert (
        get_assigned_kinds(42)
        == {row.seq: row.kind for row in assignments if row.kind}
        != get_assigned_kinds(43)
    )


def test_injects_caller_assigned_kind_and_rejects_unknown_kind(spark):
    cards_df = make_df(
        spark, [{"card_id": 1, "user_id": 1, "base_amount": 40}], CARD_SCHEMA
    )

    def inject_anomaly(kind):
        assigned_df = make_df(
            spark,
            [make_payment(1, kind=kind)],
            {**TRANSACTION_SCHEMA, "kind": "string"},
        )
        return injection.plant(assigned_df, cards_df).collect()

    assert [(row.amount, row.location_2) for row in inject_anomaly("card_copy")] == [
        (80, 20),
        (80, 24),
    ]
    with pytest.raises(Exception, match="unknown kind of fraud: skimming"):
        inject_anomaly("skimming")
