"""Machine learning queries that fit models to the dataset and apply them to it."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.learning import (
    classifiers,
    features,
    forecast,
    outliers,
    places,
    point_in_time,
    segments,
    thresholds,
)
from cardwarden.operators.reviews import with_outcomes
from cardwarden.plans.scratch import materialize, create_scratch_folder
from cardwarden.queries import inputs


def learned_fraud_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each transaction's fraud probability with a model trained on the reviews for 75% of cards."""
    output_dir = create_scratch_folder(spark, "fraud-score")
    return classifiers.train_fraud_model(
        _build_features(spark, folder), inputs.reviews(spark, folder), output_dir
    ).rows


def learned_fraud_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of each confirmed fraud, including those the analyst left unlabelled."""
    output_dir = create_scratch_folder(spark, "fraud-kind")
    return classifiers.train_fraud_kind_model(
        _build_features(spark, folder), inputs.reviews(spark, folder), output_dir
    ).rows


def learned_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the value, geo and freq rule thresholds to the reviews and evaluate them on held-out cards."""
    windows_df = inputs.windows(spark, folder)
    profiles_df = inputs.profiles(spark, folder)
    return thresholds.fit_thresholds(
        windows_df, profiles_df, inputs.reviews(spark, folder)
    )


def learned_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each amount relative to the card's amount distribution."""
    model = outliers.fit_amount_model(
        inputs.history(spark, folder),
        f"{create_scratch_folder(spark, 'amounts')}/model",
    )
    return outliers.amount_scores(inputs.archive(spark, folder), model)


def learned_outlier_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an unsupervised outlier score per transaction. Review outcomes are joined for evaluation only."""
    features_df = features.build_numeric_features(
        inputs.windows(spark, folder), inputs.profiles(spark, folder)
    )
    labelled_df = with_outcomes(
        outliers.outlier_scores(features_df), inputs.reviews(spark, folder)
    )
    return labelled_df.select("seq", "card_id", "outlier_score", "is_fraud")


def learned_card_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards into five segments by activity, spending and alert rate."""
    return segments.segment_cards(
        inputs.history(spark, folder), create_scratch_folder(spark, "segments")
    )


def learned_card_places(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each card's transactions into up to three typical locations."""
    return places.cluster_card_locations(inputs.history(spark, folder))


def alert_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last week's hourly alert counts from earlier weeks and return them with the actual counts."""
    return forecast.forecast_alerts(inputs.history(spark, folder))


def _build_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_transaction_features(
        inputs.windows(spark, folder), inputs.profiles(spark, folder)
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each card's recent velocity, spending, location and known-fraud features as of each transaction."""
    features_df = point_in_time.point_in_time_features(
        inputs.archive(spark, folder), inputs.reviews(spark, folder)
    )
    return materialize(features_df, "point-in-time")
