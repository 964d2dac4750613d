"""Cluster each card's locations, since a single mean location fails for cardholders who travel or move.

Runs k-means for all cards at once, over each card's distinct locations weighted by row count. Locations are shuffled once
regardless of the number of iterations. A regular card's locations go to one task, which runs all its iterations. A hot
card's stay distributed: each iteration broadcasts the centroids and pre-aggregates the locations by nearest centroid
before the shuffle. In both cases, only cards that have not yet converged run the next iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cardwarden.functions.columns import extend, aliased_columns, struct_of
from cardwarden.functions.geo import HAS_COORDINATES
from cardwarden.functions.numbers import exact_mean
from cardwarden.plans.hot_keys import HotKeys
from cardwarden.plans.scratch import BatchScratch, RollingScratch
from cardwarden.plans.sizes import get_task_count

N_CLUSTERS = 3

_POSITION_COLUMNS = ("card_id", "location_1", "location_2")
_CENTROID_SCHEMA = "card_id bigint, centre_1 double, centre_2 double, n_rows bigint"
# Stored coordinates are whole millionths of a degree, so their scaled sums are exact.
_COORDINATE_SCALE = 1_000_000


def cluster_card_locations(history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return three centroids per card, or one per distinct location if fewer, ranked by descending ``n_rows``.

    A card has converged once an iteration reduces its sum of squared distances by less than the fraction ``tolerance``.
    """
    locations = history.filter(f"card_id IS NOT NULL AND {HAS_COORDINATES}").select(
        *_POSITION_COLUMNS
    )
    hot_keys = HotKeys.find(history.filter(HAS_COORDINATES), ["card_id"])
    n_tasks = get_task_count(history.sparkSession, history.count())
    centroids = _cluster_regular_cards(
        locations.filter(f"NOT {hot_keys.is_hot}"), n_tasks, tolerance
    )
    if hot_keys:
        centroids = centroids.unionByName(
            _cluster_hot_cards(locations.filter(hot_keys.is_hot), tolerance)
        )
    return centroids.selectExpr(
        "card_id",
        "row_number() OVER (PARTITION BY card_id ORDER BY n_rows DESC, centre_1, centre_2) AS place_no",
        "centre_1",
        "centre_2",
        "n_rows",
        "sum(n_rows) OVER (PARTITION BY card_id) AS card_rows",
    )


def _cluster_regular_cards(df: DataFrame, n_tasks: int, tolerance: float) -> DataFrame:
    """Compute centroids for cards that fit in a single task, one batch of cards at a time."""
    positions = (
        df.repartition(n_tasks, "card_id")
        .groupBy(*_POSITION_COLUMNS)
        .count()
        .sortWithinPartitions(*_POSITION_COLUMNS)
    )
    scaled_coords = (
        f"bigint(round(location_{n} * {_COORDINATE_SCALE})) AS units_{n}"
        for n in (1, 2)
    )
    return positions.selectExpr(
        "bigint(card_id) AS card_id", *scaled_coords, "count"
    ).mapInArrow(
        lambda batches: (
            _cluster_batch(batch, tolerance) for batch in _rebatch_by_card(batches)
        ),
        _CENTROID_SCHEMA,
    )


def _rebatch_by_card(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by card so that no card spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        card_ids = batch["card_id"].to_numpy()
        last_card_start = int(np.searchsorted(card_ids, card_ids[-1]))
        if (
            last_card_start
            or pending
            and pending[-1]["card_id"][0].as_py() != card_ids[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_card_start)])
            pending = []
        pending.append(batch.slice(last_card_start))
    if pending:
        yield pa.concat_batches(pending)


def _cluster_batch(positions: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Run the NumPy equivalent of ``_lloyd_step`` on a batch of complete cards until all have converged."""
    card_ids, starts, card_idx = np.unique(
        positions["card_id"].to_numpy(), return_index=True, return_inverse=True
    )
    scaled_coords = np.column_stack(
        [positions[f"units_{n}"].to_numpy() for n in (1, 2)]
    )
    counts = positions["count"].to_numpy()
    centroids = _init_centroids(
        scaled_coords / _COORDINATE_SCALE, counts, starts, card_idx
    )
    n_rows = np.zeros(centroids.shape[:2], np.int64)
    cost = np.full(len(card_ids), np.inf)
    has_centroid = np.isfinite(centroids[:, :, 0])
    while len(card_idx):
        distances = _squared_distances(
            scaled_coords / _COORDINATE_SCALE, centroids[card_idx]
        )
        nearest = card_idx, distances.argmin(axis=1)
        sizes = np.zeros_like(n_rows)
        totals = np.zeros(centroids.shape, np.int64)
        np.add.at(sizes, nearest, counts)
        np.add.at(totals, nearest, scaled_coords * counts[:, None])
        no_empty_clusters = ((sizes > 0) == has_centroid).all(axis=1)
        to_update = has_centroid & no_empty_clusters[:, None]
        centroids[to_update], n_rows[to_update] = (
            totals[to_update] / (sizes[to_update][:, None] * _COORDINATE_SCALE),
            sizes[to_update],
        )
        new_cost = np.bincount(card_idx, distances.min(axis=1) * counts, len(card_ids))
        is_active = (no_empty_clusters & (new_cost < (1 - tolerance) * cost))[card_idx]
        card_idx = card_idx[is_active]
        scaled_coords = scaled_coords[is_active]
        counts = counts[is_active]
        cost = new_cost
    columns = (
        card_ids.repeat(has_centroid.sum(axis=1)),
        *centroids[has_centroid].T,
        n_rows[has_centroid],
    )
    return pa.record_batch(
        list(columns), names=["card_id", "centre_1", "centre_2", "n_rows"]
    )


def _init_centroids(
    points: np.ndarray, counts: np.ndarray, starts: np.ndarray, card_idx: np.ndarray
) -> np.ndarray:
    """Seed farthest-first from each card's most frequent point. Ties go to the last point; unused centroids are infinite."""
    centroids = np.full((len(starts), N_CLUSTERS, 2), np.inf)
    scores = counts
    for cluster in range(N_CLUSTERS):
        max_scores = np.maximum.reduceat(scores, starts)
        seed_idx = np.maximum.reduceat(
            np.where(scores == max_scores[card_idx], np.arange(len(card_idx)), 0),
            starts,
        )
        centroids[max_scores > 0, cluster] = points[seed_idx[max_scores > 0]]
        scores = _squared_distances(points, centroids[card_idx]).min(axis=1)
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centroids[:, :, axis]) ** 2 for axis in range(2)
    )


def _cluster_hot_cards(df: DataFrame, tolerance: float) -> DataFrame:
    """Compute centroids for hot cards. ``HotKeys`` limits their number, so the centroids are safe to broadcast."""
    point_expr = struct_of(
        centre_1="double(location_1)", centre_2="double(location_2)", n_rows="0L"
    )
    checkpoint = RollingScratch("places")
    with BatchScratch() as scratch:
        positions = extend(
            scratch.materialize(df.groupBy(*_POSITION_COLUMNS).count(), "positions"),
            point=point_expr,
        )
        cards = positions.groupBy("card_id").agg(
            *aliased_columns(places="array(max(struct(count, point)).point)")
        )
        for _ in range(N_CLUSTERS - 1):
            cards = checkpoint.advance(
                _add_farthest_centroid(_assign_nearest_centroid(positions, cards))
            )
        cards = extend(cards, cost="double('inf')", is_settled="false")
        while not (unconverged := cards.filter("NOT is_settled")).isEmpty():
            updated = _lloyd_step(
                _assign_nearest_centroid(positions, unconverged), unconverged, tolerance
            )
            cards = checkpoint.advance(cards.filter("is_settled").unionByName(updated))
    return cards.selectExpr("card_id", "inline(places)")


def _assign_nearest_centroid(positions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the cards' locations with the index of the ``nearest`` centroid and the squared ``distance`` to it."""
    df = positions.join(broadcast(cards.select("card_id", "places")), "card_id")
    distances = {
        f"to_{cluster}": " + ".join(
            f"pow(point.centre_{n} - get(places, {cluster}).centre_{n}, 2)"
            for n in (1, 2)
        )
        for cluster in range(N_CLUSTERS)
    }
    df = extend(extend(df, **distances), distance=f"least({', '.join(distances)})")
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(distances)
    )
    return extend(df, nearest=f"CASE distance {when_clauses} END")


def _add_farthest_centroid(assignments: DataFrame) -> DataFrame:
    """Add a centroid at each card's location farthest from its current centroids, if it has an unused location."""
    farthest = assignments.groupBy("card_id").agg(
        *aliased_columns(seed="max(struct(distance, point, places))")
    )
    return farthest.selectExpr(
        "card_id", "array_union(seed.places, array(seed.point)) AS places"
    )


def _lloyd_step(
    assignments: DataFrame, cards: DataFrame, tolerance: float
) -> DataFrame:
    """Move each centroid to the mean of its assigned rows. A card keeps its centroids if any cluster would be empty."""

    def build_centroid_expr(cluster: int) -> str:
        in_cluster = f"FILTER (WHERE nearest = {cluster})"
        means = {
            f"centre_{n}": exact_mean(
                f"sum(location_{n} * count) {in_cluster}", f"sum(count) {in_cluster}", 6
            )
            for n in (1, 2)
        }
        return struct_of(**means, n_rows=f"sum(count) {in_cluster}")

    new_centroids = f"filter(array({', '.join(map(build_centroid_expr, range(N_CLUSTERS)))}), place -> place.n_rows > 0)"
    totals = assignments.groupBy("card_id").agg(
        *aliased_columns(new_places=new_centroids, new_cost="sum(distance * count)")
    )
    no_empty_clusters = "size(new_places) = size(places)"
    return cards.join(totals, "card_id").selectExpr(
        "card_id",
        f"IF({no_empty_clusters}, new_places, places) AS places",
        "new_cost AS cost",
        f"NOT ({no_empty_clusters} AND new_cost < {1 - tolerance!r}D * cost) AS is_settled",
    )
