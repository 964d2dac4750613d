"""Tests that jobs which iterate, fit models or inspect their input before planning handle empty tables."""

import pytest

from cardwarden.queries.catalog import all_queries

EMPTY_RESULT_QUERIES = (
    "score_replay",
    "score_backfill",
    "score_stream",
    "checkpoint_resume",
    "late_transactions",
    "history_compaction",
    "robust_profile",
    "alert_rings",
    "alert_forecast",
    "learned_fraud_score",
    "learned_fraud_kind",
    "learned_outlier_score",
    "learned_card_segments",
    "learned_card_places",
    "review_feedback",
    "history_retention",
    "point_in_time_features",
    "block_backtest",
    "stream_review_join",
)
ZERO_FILLED_ROW_COUNTS = {
    "rule_overlap": 45,
    "threshold_sweep": 35,
    "learned_thresholds": 3,
}


@pytest.mark.parametrize("name", [*EMPTY_RESULT_QUERIES, *ZERO_FILLED_ROW_COUNTS])
def test_query_handles_empty_tables(spark, empty_data, name):
    assert len(
        all_queries()[name](spark, empty_data).collect()
    ) == ZERO_FILLED_ROW_COUNTS.get(name, 0)
