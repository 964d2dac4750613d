"""Unsupervised outlier detection models."""

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.learning.features import ROW_KEYS, feature_names
from cardwarden.operators.profiles import IS_NORMAL
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import materialize, save

BINS_PER_UNIT = 16


def outlier_scores(features: DataFrame) -> DataFrame:
    """Score the output of ``features.build_numeric_features`` by each feature's upper-tail probability.

    This is the right-tail form of ECOD (Li et al., 2022): the score is the sum of the negative log empirical tail
    probabilities. The model is one histogram per feature, with its size bounded by the feature's log-scaled range.
    """
    feature_cols = feature_names(features)
    binned = materialize(
        extend(
            features,
            **{name: f"int({name} * {BINS_PER_UNIT})" for name in feature_cols},
        ),
        "measures",
    )
    histograms = [Counter() for _ in feature_cols]
    grouped_bins = binned.selectExpr(
        f"posexplode(array({', '.join(feature_cols)})) AS (measure, bin)"
    ).groupBy("measure", "bin")
    for feature_idx, bin_idx, count in grouped_bins.count().collect():
        histograms[feature_idx][bin_idx] = count
    terms = [
        f"{_bin_scores_sql(histogram)}[{name}]"
        for name, histogram in zip(feature_cols, histograms)
    ]
    return binned.selectExpr(*ROW_KEYS, f"{' + '.join(terms)} AS outlier_score")


def _bin_scores_sql(histogram: Counter[int]) -> str:
    """Return a SQL array expression with the negative log of each bin's smoothed upper-tail probability."""
    tail_counts = list(
        accumulate(
            histogram[bin_idx] for bin_idx in range(max(histogram, default=0), -1, -1)
        )
    )[::-1]
    return (
        "array("
        + ", ".join(
            f"{math.log((tail_counts[0] + 1) / (count + 1))!r}D"
            for count in tail_counts
        )
        + ")"
    )


def fit_amount_model(history: DataFrame, path: str, min_rows: int = 5) -> DataFrame:
    """Fit, save and return a log-normal model of non-anomalous amounts, as ``mu`` and ``sigma`` per card.

    A card needs at least ``min_rows`` positive amounts with non-zero variance. The row with a null ``card_id`` holds
    the model pooled across all cards.
    """
    amounts = history.filter(f"{IS_NORMAL} AND amount > 0")
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        varies="min(amount) < max(amount)",
        mu="avg(ln(amount))",
        sigma="std(ln(amount))",
    )
    card_models = (
        amounts.groupBy("card_id").agg(*agg_exprs).filter(f"n_rows >= {min_rows}")
    )
    models = card_models.unionByName(amounts.agg(*agg_exprs), allowMissingColumns=True)
    return save(models.filter("varies").drop("varies"), path)


def amount_scores(
    transactions: DataFrame, model: DataFrame, max_z: float = 3
) -> DataFrame:
    """Compute the log-scale z-score of each valid, positive amount using its card's model or the pooled fallback."""
    card_models = model.filter("card_id IS NOT NULL").selectExpr(
        "card_id", "struct(mu, sigma) AS own"
    )
    pooled_model = (
        model.filter("card_id IS NULL").selectExpr("struct(mu, sigma)").scalar()
    )
    payments = valid_transactions(transactions).filter("amount > 0")
    joined = salted_lookup_join(
        payments,
        card_models,
        ["card_id"],
        spread_by="seq",
        how="left",
        like=transactions,
    )
    joined = extend(
        joined.withColumn("pooled", pooled_model), fit="coalesce(own, pooled)"
    )
    scored = joined.selectExpr(
        "seq",
        "card_id",
        "own IS NOT NULL AS own_model",
        "fit.mu",
        "fit.sigma",
        "try_divide(ln(amount) - fit.mu, fit.sigma) AS z_score",
    )
    return extend(scored, is_outlier=f"(z_score > {max_z}D) IS TRUE")
