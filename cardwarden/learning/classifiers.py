"""Train fraud and fraud-kind classifiers on analyst reviews.

Both models are logistic regressions. Their loss has a unique minimum, so the fit depends only on the training data,
not on its partitioning. Each job writes ``model`` and the holdout metrics (``quality``) under its output folder.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.learning.features import feature_names
from cardwarden.operators.reviews import with_outcomes
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import materialize, save
from cardwarden.plans.sequences import Sequences

_FIT_PARAMS = {"regParam": 0.002, "maxIter": 40, "tol": 1e-4}
TRAINING_ROWS_PER_TASK = 50_000


class TrainingResult(NamedTuple):
    """A model's persisted predictions and a single row of evaluation metrics for the held-out cards."""

    rows: DataFrame
    quality: DataFrame


def train_fraud_model(
    features: DataFrame, reviews: DataFrame, output: str
) -> TrainingResult:
    """Train and save a binary classifier, then reload it to compute a ``fraud_score`` for every row of ``features``.

    If either class is missing from the training set, no model is fitted and all rows get the smoothed fraud rate.
    """
    feature_cols = feature_names(features)
    dataset = materialize(with_outcomes(features, reviews), "features")
    train_df = extend(
        dataset.filter("NOT held_out AND is_fraud IS NOT NULL"),
        label="double(is_fraud)",
    )
    n_rows, n_fraud = train_df.selectExpr("count(*)", "count_if(is_fraud)").first()
    if 0 < n_fraud < n_rows:
        _fit(train_df, feature_cols, n_rows, "binomial").save(f"{output}/model")
        scored = apply_fraud_model(dataset, feature_cols, f"{output}/model")
    else:
        scored = extend(dataset, fraud_score=f"{(n_fraud + 1) / (n_rows + 2)!r}D")
    scores = save(
        scored.select("seq", "held_out", "is_fraud", "fraud_score"), f"{output}/scores"
    )
    return TrainingResult(
        scores,
        save(
            compute_roc_auc(scores.filter("held_out"), "fraud_score"),
            f"{output}/quality",
        ),
    )


def apply_fraud_model(
    df: DataFrame, feature_cols: Sequence[str], model_path: str
) -> DataFrame:
    """Add ``fraud_score`` using a saved model trained on ``feature_cols``, evaluated as a single SQL expression."""
    model = LogisticRegressionModel.load(model_path)
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight!r}D * double({name})"
        for name, weight in zip(feature_cols, weights, strict=True)
    ]
    return extend(
        df, fraud_score=f"1 / (1 + exp(-({' + '.join(terms)} + {model.intercept!r}D)))"
    )


def train_fraud_kind_model(
    features: DataFrame, reviews: DataFrame, output: str
) -> TrainingResult:
    """Train a multiclass classifier and compute a ``predicted_kind`` for every confirmed fraud.

    The ``kinds`` table maps label indices to fraud kinds.
    """
    feature_cols = feature_names(features)
    dataset = materialize(
        with_outcomes(features, reviews).filter("is_fraud"), "features"
    )
    train_df = dataset.filter("NOT held_out AND fraud_kind IS NOT NULL")
    kind_counts = materialize(train_df.groupBy("fraud_kind").count(), "kinds")
    indexed_kinds = (
        Sequences.whole(kind_counts, ["fraud_kind"])
        .with_running("sum", kind_no="1")
        .rows
    )
    kinds = save(
        indexed_kinds.selectExpr(
            "fraud_kind", "kind_no - 1D AS label", "count AS n_rows"
        ),
        f"{output}/kinds",
    )
    n_kinds, n_rows = kinds.selectExpr("count(*)", "sum(n_rows)").first()

    classified = extend(dataset, prediction="0D")
    if n_kinds > 1:
        model = _fit(
            salted_lookup_join(train_df, kinds, ["fraud_kind"], spread_by="seq"),
            feature_cols,
            n_rows,
            "multinomial",
        )
        model.save(f"{output}/model")
        classified = model.transform(_assemble_features(dataset, feature_cols))
    classified = classified.select("seq", "held_out", "fraud_kind", "prediction")
    label_lookup = kinds.selectExpr(
        "label AS prediction", "fraud_kind AS predicted_kind"
    )
    decoded = salted_lookup_join(
        classified, label_lookup, ["prediction"], spread_by="seq", how="left"
    )
    predictions = save(decoded.drop("prediction"), f"{output}/predictions")
    metrics = predictions.filter("held_out AND fraud_kind IS NOT NULL").agg(
        *aliased_columns(
            n_rows="count(*)",
            accuracy="try_divide(count_if(predicted_kind = fraud_kind), count(*))",
        )
    )
    return TrainingResult(predictions, save(metrics, f"{output}/quality"))


def compute_roc_auc(df: DataFrame, score_col: str) -> DataFrame:
    """Return a single row with both class counts and the exact ROC AUC of ``score_col``."""
    labelled = df.filter("is_fraud IS NOT NULL").selectExpr(
        f"{score_col} AS level", "is_fraud"
    )
    counts_by_score = labelled.groupBy("level").agg(
        *aliased_columns(fraud="count_if(is_fraud)", sound="count_if(NOT is_fraud)")
    )
    ranked = (
        Sequences.whole(counts_by_score, ["level"], like=labelled)
        .with_running("sum", sound_through="sound")
        .rows
    )
    ranked = extend(ranked, sound_below="sound_through - sound / 2")
    return ranked.agg(
        *aliased_columns(
            n_fraud="coalesce(sum(fraud), 0)",
            n_sound="coalesce(sum(sound), 0)",
            area_under_roc="try_divide(sum(fraud * sound_below), double(sum(fraud)) * sum(sound))",
        )
    )


def _fit(
    train_df: DataFrame, feature_cols: Sequence[str], n_rows: int, family: str
) -> LogisticRegressionModel:
    """Fit a logistic regression model.

    Few rows are labelled and every iteration scans them all, so repartition first to avoid many small tasks.
    """
    repartitioned = train_df.repartition(
        math.ceil(n_rows / TRAINING_ROWS_PER_TASK), "seq"
    )
    return LogisticRegression(family=family, **_FIT_PARAMS).fit(
        _assemble_features(repartitioned, feature_cols).select("features", "label")
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
