"""Graph analytics on cards linked by shared locations. Avoids pairwise joins of the cards at a location."""

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.functions.geo import HAS_POSITION
from cardwarden.operators.profiles import IS_ALERT
from cardwarden.operators.reviews import get_review_outcomes
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.components import connected_components
from cardwarden.plans.hot_keys import HotKeys, salted_lookup_join
from cardwarden.plans.scratch import RollingScratch, materialize

LOCATION_COLUMNS = ["location_1", "location_2"]
CHECKPOINT_INTERVAL = 5

# Pack a cell's two indices into one order-preserving integer. The offsets give the four neighbours that sort after it.
_ROW_STRIDE = 1 << 32
_CELL_CODE = f"cell_1 * {_ROW_STRIDE} + cell_2 + {_ROW_STRIDE // 2}"
_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def alert_rings(history: DataFrame) -> DataFrame:
    """Find connected components of cards with alerts at identical locations, such as a compromised terminal.

    Each card is linked to the location's minimum card ID, so only one edge per card and location is needed.
    """
    visits = history.filter(f"{IS_ALERT} AND {HAS_POSITION}").select(
        "card_id", *LOCATION_COLUMNS
    )
    edges = materialize(_get_shared_location_visits(visits), "links")
    components = connected_components(
        edges.selectExpr("card_id AS a", "least_card AS b")
    )
    location_counts = edges.groupBy("card_id").agg(
        *aliased_columns(n_shared_places="count(*)")
    )
    cards = materialize(
        components.toDF("card_id", "ring_id").join(location_counts, "card_id"), "rings"
    )
    ring_sizes = cards.groupBy("ring_id").agg(*aliased_columns(ring_size="count(*)"))
    with_ring_size = salted_lookup_join(
        cards, ring_sizes, ["ring_id"], spread_by="card_id"
    )
    return with_ring_size.select("card_id", "ring_id", "ring_size", "n_shared_places")


def alert_hotspots(history: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Find grid cells with alerts from multiple cards and merge adjacent ones, including diagonals, into hotspots."""
    cell_exprs = {
        f"cell_{axis}": f"int(floor(location_{axis} * {cells_per_degree}))"
        for axis in (1, 2)
    }
    alerts = extend(
        extend(history.filter(f"{IS_ALERT} AND {HAS_POSITION}"), **cell_exprs),
        node=_CELL_CODE,
    )
    visits = materialize(alerts.groupBy("node", "card_id").count(), "visits")
    cells = (
        visits.groupBy("node")
        .agg(*aliased_columns(n_alerts="sum(count)", n_visitors="count(*)"))
        .filter("n_visitors >= 2")
    )

    neighbours = ", ".join(f"node + {offset}" for offset in _NEIGHBOUR_OFFSETS)
    edges = cells.selectExpr("node AS a", f"explode(array({neighbours})) AS b").join(
        cells.selectExpr("node AS b"), "b"
    )
    hotspot_cells = cells.join(connected_components(edges), "node", "left")
    hotspot_cells = materialize(
        hotspot_cells.selectExpr(
            "node", "n_alerts", "coalesce(component, node) AS hotspot"
        ),
        "hotspots",
    )

    hotspot_sizes = (
        salted_lookup_join(visits, hotspot_cells, ["node"], spread_by="card_id")
        .groupBy("hotspot")
        .agg(
            *aliased_columns(
                n_cells="count(DISTINCT node)", n_cards="count(DISTINCT card_id)"
            )
        )
    )
    return salted_lookup_join(
        hotspot_cells, hotspot_sizes, ["hotspot"], spread_by="node"
    ).selectExpr(
        *_decode_cell("node", "cell"),
        "n_alerts",
        *_decode_cell("hotspot", "hotspot"),
        "n_cells",
        "n_cards",
    )


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    steps: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud to cards used at the same locations.

    Each step sets a location's risk to the mean of its cards, then sets a card's risk to a weighted average of its
    prior and the mean of its locations.
    """
    valid = valid_transactions(transactions)
    labelled = valid.join(
        get_review_outcomes(reviews).filter("is_fraud"), "seq", "left"
    )
    priors = materialize(
        labelled.groupBy("card_id").agg(
            *aliased_columns(prior="max(int(is_fraud IS TRUE))")
        ),
        "priors",
    )
    visits = valid.filter(HAS_POSITION).select("card_id", *LOCATION_COLUMNS)
    edges = HotKeys.find(transactions, ["card_id"]).join(
        _get_shared_location_visits(visits),
        priors,
        spread_by=", ".join(LOCATION_COLUMNS),
    )
    edges = materialize(edges.select("card_id", "prior", *LOCATION_COLUMNS), "links")
    hot_cards, hot_locations = HotKeys.find_each(edges, ["card_id"], LOCATION_COLUMNS)

    risk_expr = f"{prior_weight}D * max(prior) + {1 - prior_weight}D * avg(risk)"
    card_risk = edges.groupBy("card_id").agg(
        *aliased_columns(n_places="count(*)", risk="double(max(prior))")
    )
    checkpointer = RollingScratch("risk")
    for step in range(steps):
        if step and step % CHECKPOINT_INTERVAL == 0:
            card_risk = checkpointer.advance(card_risk)
        from_cards = hot_cards.join(
            edges,
            card_risk.select("card_id", "risk"),
            spread_by=", ".join(LOCATION_COLUMNS),
        )
        location_risk = from_cards.groupBy(LOCATION_COLUMNS).agg(
            *aliased_columns(risk="avg(risk)")
        )
        from_locations = hot_locations.join(edges, location_risk, spread_by="card_id")
        card_risk = from_locations.groupBy("card_id").agg(
            *aliased_columns(n_places="count(*)", risk=risk_expr)
        )
    return priors.join(card_risk, "card_id", "left").selectExpr(
        "card_id",
        "prior",
        "coalesce(n_places, 0) AS n_places",
        "coalesce(risk, prior) AS risk",
    )


def find_compromised_locations(
    transactions: DataFrame, reviews: DataFrame, min_victims: int = 2
) -> DataFrame:
    """Find common points of purchase: locations where several cards were used before their first confirmed fraud.

    An exposure is a victim's first visit. ``n_at_risk`` counts the location's cards with no confirmed fraud yet.
    """
    valid = valid_transactions(transactions)
    confirmed = valid.join(
        get_review_outcomes(reviews).filter("is_fraud"), "seq", "left_semi"
    )
    first_fraud = confirmed.groupBy("card_id").agg(
        *aliased_columns(defrauded_at="min(arrived_at)")
    )
    visits = (
        valid.filter(HAS_POSITION)
        .groupBy("card_id", *LOCATION_COLUMNS)
        .agg(*aliased_columns(visited_at="min(arrived_at)"))
    )
    visits = HotKeys.find(transactions, ["card_id"]).join(
        visits, first_fraud, spread_by=", ".join(LOCATION_COLUMNS), how="left"
    )
    is_victim = "visited_at < defrauded_at"
    agg_columns = aliased_columns(
        n_cards="count(*)",
        n_victims=f"count_if({is_victim})",
        n_at_risk="count_if(defrauded_at IS NULL)",
        first_exposure_at=f"min(visited_at) FILTER (WHERE {is_victim})",
        last_exposure_at=f"max(visited_at) FILTER (WHERE {is_victim})",
    )
    suspect_locations = (
        visits.groupBy(LOCATION_COLUMNS)
        .agg(*agg_columns)
        .filter(f"n_victims >= {min_victims}")
    )
    return extend(suspect_locations, victim_share="n_victims / n_cards")


def _get_shared_location_visits(visits: DataFrame) -> DataFrame:
    """Return distinct card-location pairs for locations with multiple cards, with the minimum ID as ``least_card``."""
    locations = visits.groupBy(LOCATION_COLUMNS).agg(
        *aliased_columns(least_card="min(card_id)", greatest_card="max(card_id)")
    )
    shared = locations.filter("least_card < greatest_card").drop("greatest_card")
    return (
        HotKeys.find(visits, LOCATION_COLUMNS)
        .join(visits.distinct(), shared, spread_by="card_id")
        .drop("salt")
    )


def _decode_cell(code: str, prefix: str) -> list[str]:
    return [
        f"int(shiftright({code}, 32)) AS {prefix}_1",
        f"int(pmod({code}, {_ROW_STRIDE}) - {_ROW_STRIDE // 2}) AS {prefix}_2",
    ]
