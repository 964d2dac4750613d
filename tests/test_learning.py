"""Tests for the ML models: held-out accuracy, data leakage, and behaviour on edge-case or small inputs."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cardwarden.functions.columns import extend
from cardwarden.learning import (
    classifiers,
    features,
    forecast,
    outliers,
    places,
    segments,
)
from cardwarden.operators.profiles import build_card_profiles
from cardwarden.operators.reviews import IS_HELD_OUT
from cardwarden.operators.windows import CardWindows
from cardwarden.plans import scratch
from cardwarden.plans.hot_keys import HotKeys
from cardwarden.queries import inputs, learning
from cardwarden.queries.plain_sql import with_dependencies
from cardwarden.schemas import HISTORY_SCHEMA
from tests.builders import (
    make_df,
    make_history_row,
    make_payment,
    settings,
    read_table_rows,
)
from tests.compare import assert_same_rows, run_sql


def build_features(spark, folder):
    return features.build_transaction_features(
        inputs.windows(spark, folder), inputs.profiles(spark, folder)
    )


def area_under_roc(df, score_col: str) -> float:
    labelled_pdf = df.where("is_fraud IS NOT NULL").toPandas()
    n_fraud = labelled_pdf.is_fraud.sum()
    n_legitimate = (~labelled_pdf.is_fraud).sum()
    return (
        labelled_pdf[score_col].rank()[labelled_pdf.is_fraud].sum()
        - n_fraud * (n_fraud + 1) / 2
    ) / (n_fraud * n_legitimate)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_fraud_model_meets_auc_threshold_on_held_out_cards(
    spark, sample_data, tmp_path
):
    features_df = build_features(spark, sample_data)
    reviews_df = inputs.reviews(spark, sample_data)
    result = classifiers.train_fraud_model(features_df, reviews_df, str(tmp_path))
    auc = area_under_roc(result.rows.where("held_out"), "fraud_score")
    assert auc >= 0.8 and result.quality.first().area_under_roc == pytest.approx(auc)
    assert (
        result.rows.where("fraud_score BETWEEN 0 AND 1").count()
        == inputs.transactions(spark, sample_data).count()
    )


def test_held_out_reviews_do_not_affect_any_score(spark, awkward_data, tmp_path):
    held_out_df = inputs.transactions(spark, awkward_data).where(IS_HELD_OUT)
    train_reviews_df = inputs.reviews(spark, awkward_data).join(
        held_out_df, "seq", "left_anti"
    )
    without_held_out_df = classifiers.train_fraud_model(
        build_features(spark, awkward_data), train_reviews_df, str(tmp_path)
    ).rows
    baseline_df = learning.learned_fraud_score(spark, awkward_data)
    scores = [
        df.select("seq", "fraud_score").collect()
        for df in (without_held_out_df, baseline_df)
    ]
    assert_same_rows(*scores)


def test_fraud_kind_model_meets_accuracy_threshold_on_held_out_cards(
    spark, larger_data, tmp_path
):
    features_df = build_features(spark, larger_data)
    reviews_df = inputs.reviews(spark, larger_data)
    result = classifiers.train_fraud_kind_model(features_df, reviews_df, str(tmp_path))
    labelled_rows = result.rows.where("held_out AND fraud_kind IS NOT NULL").collect()
    accuracy = sum(row.fraud_kind == row.predicted_kind for row in labelled_rows) / len(
        labelled_rows
    )
    assert (
        len(labelled_rows) >= 500
        and accuracy >= 0.6
        and result.quality.first().accuracy == pytest.approx(accuracy)
    )


def test_held_out_kinds_do_not_affect_any_prediction(spark, awkward_data, tmp_path):
    held_out_df = (
        inputs.transactions(spark, awkward_data)
        .where(IS_HELD_OUT)
        .selectExpr("seq", "'invented' AS other_kind")
    )
    reviews_df = inputs.reviews(spark, awkward_data).join(held_out_df, "seq", "left")
    relabelled_df = extend(reviews_df, fraud_kind="coalesce(other_kind, fraud_kind)")
    predictions_df = classifiers.train_fraud_kind_model(
        build_features(spark, awkward_data), relabelled_df, str(tmp_path)
    ).rows
    assert not predictions_df.where("fraud_kind = 'invented'").isEmpty()
    baseline_df = learning.learned_fraud_kind(spark, awkward_data)
    assert_same_rows(
        *(
            df.select("seq", "predicted_kind").collect()
            for df in (predictions_df, baseline_df)
        )
    )


def test_fraud_kind_model_predicts_rarest_of_many_classes(spark, tmp_path):
    features_df = spark.range(1, 302).selectExpr(
        "id AS seq", "0L AS card_id", "double(id = 301) AS is_odd_one"
    )
    reviews_df = features_df.selectExpr(
        "seq AS review_id",
        "seq",
        "timestamp_seconds(0) AS reviewed_at",
        "true AS is_fraud",
    ).selectExpr("*", "string((seq + 1) DIV 2) AS fraud_kind")
    predictions_df = classifiers.train_fraud_kind_model(
        features_df, reviews_df, str(tmp_path)
    ).rows
    assert predictions_df.where("seq = 301").first().predicted_kind == "151"


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    scores_df = spark.range(4).selectExpr(
        "0.5 + id * 1e-9 AS score", "id IN (1, 3) AS is_fraud"
    )
    assert classifiers.compute_roc_auc(scores_df, "score").first() == (2, 2, 0.75)


def test_outlier_score_does_not_saturate_for_extreme_amounts(spark):
    amounts = [101.0] * 10 + [1e6 + 1, 1e8 + 1]
    rows = [
        make_payment(seq, 10 * seq, amount=amount, card_limit=1)
        for seq, amount in enumerate(amounts)
    ]
    profiles_df = build_card_profiles(
        make_df(spark, [make_history_row()], HISTORY_SCHEMA)
    )
    scored_df = outliers.outlier_scores(
        features.build_numeric_features(CardWindows(make_df(spark, rows)), profiles_df)
    )
    *_, normal_score, large_score, extreme_score = (
        row.outlier_score for row in scored_df.orderBy("seq").collect()
    )
    assert normal_score < large_score < extreme_score


def test_single_class_reviews_produce_constant_predictions(
    spark, awkward_data, tmp_path
):
    features_df = build_features(spark, awkward_data)
    reviews_df = inputs.reviews(spark, awkward_data).where("fraud_kind = 'geo'")
    scored_df = classifiers.train_fraud_model(
        features_df, reviews_df, f"{tmp_path}/a"
    ).rows
    (score,) = {row.fraud_score for row in scored_df.collect()}
    kinds = {
        row.predicted_kind
        for row in classifiers.train_fraud_kind_model(
            features_df, reviews_df, f"{tmp_path}/b"
        ).rows.collect()
    }
    assert 0.5 < score < 1 and kinds == {"geo"}


def test_unsupervised_outlier_scores_rank_fraud_higher(
    spark, sample_data, awkward_data
):
    assert (
        area_under_roc(
            learning.learned_outlier_score(spark, sample_data), "outlier_score"
        )
        >= 0.7
    )
    scores = [
        row.outlier_score
        for row in learning.learned_outlier_score(spark, awkward_data).collect()
    ]
    assert len(scores) == inputs.transactions(spark, awkward_data).count() and all(
        map(math.isfinite, scores)
    )


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
def test_segment_clusters_are_compact_and_converged(spark, request, data):
    cards_pdf = learning.learned_card_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    points = cards_pdf[list(segments.CARD_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cards_pdf.segment) == set(range(5))
    distances = squared_distances(
        points,
        np.array([points[cards_pdf.segment == n].mean(axis=0) for n in range(5)]),
    )
    assert (
        distances[range(len(cards_pdf)), cards_pdf.segment].sum()
        <= (points**2).sum() / 2
    )
    assert (distances.argmin(axis=1) == cards_pdf.segment).mean() >= 0.95


def test_segmentation_handles_few_cards_and_constant_feature(spark, tmp_path):
    rows = [
        make_history_row(card_id=card_id, amount=amount)
        for card_id, amount in enumerate([None, 0.0, -9.0, 9.0])
    ]
    cards = (
        segments.segment_cards(make_df(spark, rows, HISTORY_SCHEMA), str(tmp_path))
        .orderBy("card_id")
        .collect()
    )
    assert [row.log_amount for row in cards] == pytest.approx(
        [0, 0, math.log(10), math.log(10)]
    )
    assert cards[0].segment == cards[1].segment != cards[2].segment == cards[3].segment


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_location_clusters_cover_all_rows_and_explain_most_variance(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    positions_by_card = defaultdict(list)
    clusters_by_card = defaultdict(list)
    for row in read_table_rows(folder, "transaction_history"):
        if None not in (position := (row["location_1"], row["location_2"])):
            positions_by_card[row["card_id"]].append(position)
    for row in (
        learning.learned_card_places(spark, folder).orderBy("place_no").collect()
    ):
        clusters_by_card[row.card_id].append(row)

    assert clusters_by_card.keys() == positions_by_card.keys()
    inertia = total_sum_of_squares = 0
    for card_id, clusters in clusters_by_card.items():
        sizes = [row.n_rows for row in clusters]
        points = np.array(positions_by_card[card_id], dtype=float)
        centroids = np.array([(row.centre_1, row.centre_2) for row in clusters])
        assert len(clusters) == min(
            3, len(set(positions_by_card[card_id]))
        ) and sizes == sorted(sizes, reverse=True)
        assert sum(sizes) == clusters[0].card_rows == len(points)
        assert np.average(centroids, axis=0, weights=sizes) == pytest.approx(
            points.mean(axis=0)
        )
        inertia += squared_distances(points, centroids).min(axis=1).sum()
        total_sum_of_squares += ((points - points.mean(axis=0)) ** 2).sum()
    assert inertia <= total_sum_of_squares / 5


def test_regular_card_clustering_matches_hot_key_path_without_scratch_tables(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    saved_paths = []
    original_save = scratch.save
    rows = [
        make_history_row(card_id=card_id, location_1=lat / 4, location_2=lon / 4)
        for card_id in range(40)
        for lat, lon in rng.integers(
            -5, 5, (1 + 2 * card_id if card_id % 4 else 2, 2)
        ).tolist()
    ]
    history_df = make_df(spark, rows, HISTORY_SCHEMA)
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, path: saved_paths.append(path) or original_save(df, path),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        regular_clusters = sorted(places.cluster_card_locations(history_df).collect())
    assert not saved_paths
    hot_key_hashes = dict.fromkeys(
        (key for (key,) in history_df.selectExpr("xxhash64(card_id)").collect()), 3
    )
    monkeypatch.setattr(
        HotKeys, "find", lambda *_: HotKeys({"card_id": "bigint"}, hot_key_hashes, 1)
    )
    assert (
        sorted(places.cluster_card_locations(history_df).collect()) == regular_clusters
        and saved_paths
    )


def test_three_distinct_positions_form_three_clusters_regardless_of_distance(spark):
    rows = [
        make_history_row(location_1=latitude)
        for latitude in (1.0, 1.0, 1.0, 1.000001, 1.000001, 999.0)
    ]
    clusters = (
        places.cluster_card_locations(make_df(spark, rows, HISTORY_SCHEMA))
        .orderBy("place_no")
        .collect()
    )
    assert [(row.centre_1, row.n_rows) for row in clusters] == [
        (1.0, 3),
        (1.000001, 2),
        (999.0, 1),
    ]


def test_distant_outlier_does_not_merge_nearby_clusters(spark, split_everything):
    latitudes = (
        [47.0 + step / 100 for step in range(10)]
        + [49.5 + step / 100 for step in range(8)]
        + [999.0]
    )
    clusters_df = places.cluster_card_locations(
        make_df(
            spark,
            [make_history_row(location_1=latitude) for latitude in latitudes],
            HISTORY_SCHEMA,
        )
    )
    assert clusters_df.orderBy("place_no").select("centre_1", "n_rows").collect() == [
        (47.045, 10),
        (49.535, 8),
        (999, 1),
    ]


def test_forecast_outperforms_mean_baseline(spark, larger_data):
    hourly_pdf = learning.alert_forecast(spark, larger_data).toPandas()
    days_back_expr = f"DATE '{hourly_pdf.hour_start.min().date()}' - event_day"
    train_count_expr = f"count(*) FILTER ({days_back_expr} BETWEEN 1 AND 21)"
    test_count_expr = f"count(*) FILTER ({days_back_expr} < 1)"
    query = f"SELECT {train_count_expr} AS before, {test_count_expr} AS during FROM dated_history WHERE anomaly_flag = 'Y'"
    (counts,) = run_sql(larger_data, with_dependencies(query)).to_pylist()
    assert (
        hourly_pdf.hour_start.nunique() == len(hourly_pdf) == 168
        and hourly_pdf.n_alerts.sum() == counts["during"]
    )
    baseline_mae = (hourly_pdf.n_alerts - counts["before"] / (21 * 24)).abs().mean()
    assert (
        hourly_pdf.n_alerts - hourly_pdf.forecast
    ).abs().mean() <= 0.85 * baseline_mae


def test_forecast_trains_only_on_data_before_test_week(spark):
    noon_alerts = [make_history_row(43_200 - day * 86_400, "Y") for day in range(28)]
    noise = [make_history_row(0, "Y")] * 50 + [
        make_history_row(flag="Y", transaction_time=None),
        make_history_row(9e5, "y"),
    ]
    hourly_df = forecast.forecast_alerts(
        make_df(spark, noon_alerts + noise, HISTORY_SCHEMA)
    ).selectExpr("hour(hour_start)", "forecast")
    assert set(hourly_df.collect()) == {(hour, float(hour == 12)) for hour in range(24)}
