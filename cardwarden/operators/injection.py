"""Inject labelled fraud into real transactions to evaluate the detection rules.

Anomaly assignment, which drops invalid rows, is a separate step: ``plant`` accepts any DataFrame with a ``kind``
column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.functions.numbers import uniform
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.plans.scratch import materialize
from cardwarden.schemas import EVENT_SCHEMA

WARM_UP_ROWS = 20
DEFAULT_INJECTION_RATE = 0.06


@dataclass(frozen=True)
class AnomalyPattern:
    """An anomaly that expands a selected row into ``copies`` rows.

    ``changes`` maps column names to SQL expressions over the row, ``base_amount`` and ``copy_no``.
    """

    copies: int
    changes: dict[str, str]


# Fraud patterns, keyed by the name of the rule that should detect each one.
ANOMALY_PATTERNS = {
    "value": AnomalyPattern(1, {"amount": "10D * base_amount"}),
    "limit": AnomalyPattern(1, {"amount": "card_limit + 1D"}),
    "geo": AnomalyPattern(
        1, {"amount": "150D", "location_1": "-location_1", "location_2": "-location_2"}
    ),
    "freq": AnomalyPattern(10, {"amount": "1.5D * base_amount"}),
    "close_to_limit": AnomalyPattern(
        4, {"amount": "card_limit - 1D - 0.01D * copy_no"}
    ),
    "card_copy": AnomalyPattern(
        2, {"amount": "2D * base_amount", "location_2": "location_2 + 4D * copy_no"}
    ),
    "micro": AnomalyPattern(5, {"amount": "0.99D - 0.01D * copy_no"}),
    "rounded": AnomalyPattern(5, {"amount": "300D + 100D * copy_no"}),
    "identical": AnomalyPattern(5, {"amount": "250D"}),
    "limit_change": AnomalyPattern(
        2,
        {
            "amount": "IF(copy_no = 0, amount, 0.95D * (2 * card_limit))",
            "card_limit": "card_limit * (1 + copy_no)",
        },
    ),
}


def assign_random_anomalies(
    transactions: DataFrame,
    seed: int,
    rate: float = DEFAULT_INJECTION_RATE,
    warm_up: int = WARM_UP_ROWS,
) -> DataFrame:
    """Add ``eligible`` and ``kind``: each row after its card's warm-up gets a random kind with probability ``rate``.

    Sampling uses a hash of the seed and ``seq``, so it is independent of input order and partitioning.
    """
    kind_index = f"int({uniform(seed, 'seq', repr('kind'))} * {len(ANOMALY_PATTERNS)})"
    return _assign_anomalies(
        transactions,
        warm_up,
        f"{uniform(seed, 'seq', repr('row'))} < {float(rate)!r}D",
        kind_index,
    )


def assign_cyclic_anomalies(
    transactions: DataFrame,
    cycle_length: int = 500,
    rate: float = DEFAULT_INJECTION_RATE,
    warm_up: int = WARM_UP_ROWS,
) -> DataFrame:
    """Add ``eligible`` and ``kind`` using a deterministic rule that other tools can reproduce.

    Selects the first ``rate`` fraction of each cycle of ``seq`` values and assigns kinds round-robin.
    """
    phase = f"pmod(seq, {cycle_length})"
    return _assign_anomalies(
        transactions,
        warm_up,
        f"{phase} < {round(cycle_length * rate)}",
        f"int({phase} % {len(ANOMALY_PATTERNS)})",
    )


def plant(
    transactions: DataFrame, cards: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inject anomalies by expanding each row that has a ``kind`` into modified copies, numbered by ``copy_no``.

    Other rows pass through unchanged, as do rows of cards without a base amount, whose ``kind`` is set to null.
    ``like`` is a DataFrame that is cheaper to sample for hot keys, such as the transactions before anomaly assignment.
    """
    transactions = extend(transactions, card_limit="bigint(card_limit)")
    base_amounts = cards.select("card_id", "base_amount")
    df = salted_lookup_join(
        transactions, base_amounts, ["card_id"], spread_by="seq", how="left", like=like
    )
    df = extend(df, kind="IF(base_amount IS NULL, NULL, kind)")
    default_copies = (
        "IF(kind IS NULL, 1, raise_error('unknown kind of fraud: ' || kind))"
    )
    n_copies = _case_by_kind(
        {kind: str(pattern.copies) for kind, pattern in ANOMALY_PATTERNS.items()},
        default_copies,
    )
    df = extend(df, copy_no=f"explode(sequence(0, {n_copies} - 1))")
    changes = {
        field: {
            kind: pattern.changes[field]
            for kind, pattern in ANOMALY_PATTERNS.items()
            if field in pattern.changes
        }
        for field in EVENT_SCHEMA
    }
    df = extend(
        df,
        **{
            field: _case_by_kind(exprs, field)
            for field, exprs in changes.items()
            if exprs
        },
    )
    return df.select("seq", "copy_no", "kind", "arrived_at", *EVENT_SCHEMA)


def _assign_anomalies(
    transactions: DataFrame, warm_up: int, is_sampled: str, kind_index: str
) -> DataFrame:
    valid_df = valid_transactions(transactions)
    # Spark pushes the rank limit down into each task before the shuffle.
    ranked = extend(
        valid_df.select("card_id", "seq"),
        row_no="row_number() OVER (PARTITION BY card_id ORDER BY seq)",
    )
    first_eligible = materialize(ranked.filter(f"row_no = {warm_up + 1}"), "warm-up")
    start_seqs = first_eligible.groupBy("card_id").agg(
        *aliased_columns(eligible_from="min(seq)")
    )
    df = salted_lookup_join(
        valid_df,
        start_seqs,
        ["card_id"],
        spread_by="seq",
        how="left",
        like=transactions,
    )
    kind_expr = f"IF(eligible AND {is_sampled}, array({', '.join(map(repr, ANOMALY_PATTERNS))})[{kind_index}], NULL) AS kind"
    return extend(df, eligible="(seq >= eligible_from) IS TRUE").selectExpr(
        *transactions.columns, "eligible", kind_expr
    )


def _case_by_kind(exprs_by_kind: dict[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN '{kind}' THEN {expr}" for kind, expr in exprs_by_kind.items()
    )
    return f"CASE kind {branches} ELSE {otherwise} END"
