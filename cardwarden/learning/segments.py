"""Cluster cards by activity, spending and alert rate, so that thresholds can be set per segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.columns import extend, aliased_columns, struct_of
from cardwarden.functions.numbers import exact_mean
from cardwarden.operators.profiles import IS_ALERT
from cardwarden.plans.scratch import materialize, save

CARD_FEATURES = {
    "log_rows": "ln(1 + count(*))",
    "log_amount": f"coalesce(ln(1 + {exact_mean('sum(abs(amount))', 'count(amount)', 2)}), 0)",
    "alert_share": f"count_if({IS_ALERT}) / count(*)",
}


def build_card_features(history: DataFrame) -> DataFrame:
    """Compute the three clustering features for each card in the history."""
    return history.groupBy("card_id").agg(*aliased_columns(**CARD_FEATURES))


def segment_cards(
    history: DataFrame, output_path: str, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Fit k-means on the standardised features and assign each card a ``segment``.

    Writes ``scaling`` and ``centres`` under ``output_path``, so that ``assign_segments`` can apply them to new cards.
    """
    features = materialize(build_card_features(history), "traits")
    scaling_exprs = {
        name: struct_of(
            mean=f"coalesce(avg({name}), 0)",
            weight=f"IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0)",
        )
        for name in CARD_FEATURES
    }
    scaling = save(
        features.agg(*aliased_columns(n_cards="count(*)", **scaling_exprs)),
        f"{output_path}/scaling",
    ).first()

    centroids = [[0.0] * len(CARD_FEATURES)]
    if scaling.n_cards > 1:
        vectors = features.select(
            array_to_vector(
                expr(f"array({', '.join(_standardise_features(scaling))})")
            ).alias("features")
        )
        centroids = (
            KMeans(k=n_segments, seed=seed, maxIter=60, tol=0.01)
            .fit(vectors)
            .clusterCenters()
        )
    centroid_structs = [
        struct_of(
            segment=str(segment_id),
            **{
                name: f"{float(value)!r}D"
                for name, value in zip(CARD_FEATURES, centroid)
            },
        )
        for segment_id, centroid in enumerate(sorted(map(tuple, centroids)))
    ]
    save(
        features.sparkSession.sql(
            f"SELECT inline(array({', '.join(centroid_structs)}))"
        ),
        f"{output_path}/centres",
    )
    return assign_segments(features, output_path)


def assign_segments(features: DataFrame, model_path: str) -> DataFrame:
    """Add the ``segment`` whose saved centroid is nearest to each card's features."""
    reader = features.sparkSession.read
    scaled_features = _standardise_features(
        reader.parquet(f"{model_path}/scaling").first()
    )
    distances = [
        struct_of(
            distance=" + ".join(
                f"pow({value} - {centroid[name]!r}D, 2)"
                for name, value in zip(CARD_FEATURES, scaled_features)
            ),
            segment=str(centroid.segment),
        )
        for centroid in reader.parquet(f"{model_path}/centres").collect()
    ]
    return extend(features, segment=f"array_min(array({', '.join(distances)})).segment")


def _standardise_features(scaling) -> list[str]:
    return [
        f"({name} - {scaling[name].mean!r}D) * {scaling[name].weight!r}D"
        for name in CARD_FEATURES
    ]
