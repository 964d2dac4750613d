"""Test that full-table copies, sorts and joins scale their task count with input size without changing results."""

import re
from collections import Counter

import pytest

from cardwarden.analytics.tuning import window_size_sweep
from cardwarden.jobs import corrections
from cardwarden.learning.point_in_time import point_in_time_features
from cardwarden.operators.profiles import build_card_profiles
from cardwarden.plans.sizes import TASK_ROWS_SETTING
from cardwarden.schemas import HISTORY_SCHEMA
from cardwarden.sources.tables import FolderTable
from tests.builders import (
    make_df,
    make_history_row,
    make_payment,
    make_reviews_df,
    settings,
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {TASK_ROWS_SETTING: "20"}):
        yield


def get_shuffle_partition_counts(df, capsys, key: str) -> set[int]:
    """Return the partition counts of shuffles on `key` that Spark cannot coalesce."""
    df.explain()
    shuffle_pattern = (
        rf"Exchange hashpartitioning\({key}#.* (\d+)\), REPARTITION_BY_NUM"
    )
    return set(map(int, re.findall(shuffle_pattern, capsys.readouterr().out)))


@pytest.mark.parametrize("n_rows, n_tasks", [(60, 6), (180, 18)])
def test_sweep_task_count_scales_with_rows_times_number_of_window_sizes(
    spark, capsys, n_rows, n_tasks
):
    payments_df = make_df(spark, [make_payment(seq, 5 * seq) for seq in range(n_rows)])
    sweep_df = window_size_sweep(
        payments_df,
        build_card_profiles(make_df(spark, [make_history_row()], HISTORY_SCHEMA)),
        (5, 10),
    )
    assert get_shuffle_partition_counts(sweep_df, capsys, "card_id") == {n_tasks}
    assert sorted(sweep_df.collect()) == [
        (5, "none", n_rows, n_rows),
        (10, "none", n_rows, n_rows / 2),
    ]


@pytest.mark.parametrize("n_rows, forwards, backwards", [(50, 10, 5), (100, 20, 10)])
def test_feature_task_count_scales_with_timeline_length(
    spark, capsys, n_rows, forwards, backwards
):
    features_df = point_in_time_features(
        make_df(spark, [make_payment(seq, seq) for seq in range(n_rows)]),
        make_reviews_df(spark),
    )
    assert get_shuffle_partition_counts(features_df, capsys, "card_id") == {
        forwards,
        backwards,
    }
    assert get_shuffle_partition_counts(features_df, capsys, "seq") == {backwards}
    expected_later_rows = [
        (seq, 1, seq, seq, 100 * seq, 100, 1, 0) for seq in range(1, n_rows)
    ]
    assert sorted(features_df.collect()) == [
        (0, 1, 0, 0, 0, None, 0, 0),
        *expected_later_rows,
    ]


@pytest.mark.parametrize("n_rows, n_tasks", [(100, 6), (300, 16)])
def test_non_broadcast_correction_task_count_scales_with_table_size(
    spark, tmp_path, capsys, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(corrections, "MAX_BROADCAST_ROWS", 0)
    history = corrections.CorrectableHistory(
        spark, FolderTable(spark, f"{tmp_path}/rows", HISTORY_SCHEMA), f"{tmp_path}/log"
    )
    existing_rows = [make_history_row(i // 2) | {"amount": None} for i in range(n_rows)]
    new_rows = [make_history_row()] * 2
    history.append(make_df(spark, existing_rows, HISTORY_SCHEMA), "opening")
    flag_updates_df = make_df(spark, existing_rows[:3], HISTORY_SCHEMA).selectExpr(
        "*", "'Y' AS new_flag"
    )
    history.correct(make_df(spark, new_rows, HISTORY_SCHEMA), flag_updates_df, "first")
    corrected_df = history.read()
    expected_rows = [
        *(row | {"anomaly_flag": "Y"} for row in existing_rows[:3]),
        *existing_rows[3:],
        *new_rows,
    ]
    assert get_shuffle_partition_counts(corrected_df, capsys, "digest") == {n_tasks}
    assert Counter(corrected_df.collect()) == Counter(
        tuple(row[column] for column in HISTORY_SCHEMA) for row in expected_rows
    )
