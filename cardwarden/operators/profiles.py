"""Build each card's baseline profile from the history rows that are flagged exactly N.

The profile is derived from a small *state* of counts, exact sums and min/max values. States merge in any order, so a
profile is pre-aggregated before the shuffle and can be updated incrementally without rescanning old history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.columns import extend, aliased_columns, struct_of
from cardwarden.functions.numbers import exact_mean
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.hot_keys import salted_lookup_join
from cardwarden.schemas import (
    HISTORY_SCHEMA,
    PROFILE_SCHEMA,
    STORED_DECIMALS,
    Schema,
    cast_exprs,
)

IS_NORMAL = "anomaly_flag = 'N'"
IS_ALERT = "anomaly_flag = 'Y'"

# The history columns that are averaged, keyed by the alias used in their count, sum and mean column names.
AVERAGED_COLUMNS = {"amount": "amount", "loc1": "location_1", "loc2": "location_2"}
_SCALES = {
    alias: STORED_DECIMALS[column][1] for alias, column in AVERAGED_COLUMNS.items()
}

PROFILE_STATE_SCHEMA: Schema = {
    "card_id": "bigint",
    "n_normal": "bigint",
    **{f"n_{alias}": "bigint" for alias in AVERAGED_COLUMNS},
    **{f"sum_{alias}": f"decimal(30,{scale})" for alias, scale in _SCALES.items()},
    "n_time": "bigint",
    "first_time": HISTORY_SCHEMA["transaction_time"],
    "latest": f"struct<transaction_time: {HISTORY_SCHEMA['transaction_time']}, card_limit: int>",
}

# The aggregate expression that merges each state column.
STATE_MERGE_EXPRS = {
    **{
        name: f"sum({name})"
        for name in PROFILE_STATE_SCHEMA
        if name.startswith(("n_", "sum_"))
    },
    "first_time": "min(first_time)",
    "latest": "max(latest)",
}


def to_history_rows(verdicts: DataFrame) -> DataFrame:
    """Cast verdicts to the history schema, dropping label and evidence and rounding half away from zero."""
    return verdicts.withColumnRenamed("anomaly", "anomaly_flag").selectExpr(
        *cast_exprs(HISTORY_SCHEMA)
    )


def aggregate_profile_states(
    history: DataFrame, keys: Sequence[str] = ("card_id",)
) -> DataFrame:
    """Aggregate the normal history rows into one state per card, or per other grouping key."""
    return (
        history.filter(IS_NORMAL)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_normal="count(*)",
                **{
                    f"n_{alias}": f"count({column})"
                    for alias, column in AVERAGED_COLUMNS.items()
                },
                **{
                    f"sum_{alias}": f"sum({column})"
                    for alias, column in AVERAGED_COLUMNS.items()
                },
                n_time="count(transaction_time)",
                first_time="min(transaction_time)",
                latest=_latest("transaction_time", "card_limit"),
            )
        )
    )


def merge_states(states: DataFrame, **further_totals: str) -> DataFrame:
    """Merge each card's states into one, also computing any extra aggregates in ``further_totals``."""
    merge_exprs = STATE_MERGE_EXPRS | {
        "latest": _latest("latest.transaction_time", "latest.card_limit")
    }
    return states.groupBy("card_id").agg(
        *aliased_columns(**merge_exprs, **further_totals)
    )


def states_to_profiles(states: DataFrame) -> DataFrame:
    """Convert states to ``n_normal`` and the five profile values, passing non-state columns through.

    The gaps between sorted times add up to the last time minus the first, so their mean needs no sort.
    """
    profile_exprs = {
        f"avg_{alias}": exact_mean(f"sum_{alias}", f"n_{alias}", scale)
        for alias, scale in _SCALES.items()
    }
    time_scale = STORED_DECIMALS["transaction_time"][1]
    profile_exprs["avg_time"] = exact_mean(
        "latest.transaction_time - first_time", "n_time - 1", time_scale
    )
    profile_exprs["last_limit"] = "latest.card_limit"
    passthrough_columns = [
        name for name in states.columns if name not in STATE_MERGE_EXPRS
    ]
    return states.selectExpr(
        *passthrough_columns,
        "n_normal",
        *(f"coalesce({expr}, 0D) AS {name}" for name, expr in profile_exprs.items()),
    )


def build_card_profiles(history: DataFrame) -> DataFrame:
    """Compute each card's mean amount and location, mean time between transactions, and latest limit."""
    return states_to_profiles(aggregate_profile_states(history))


def with_cold_start_defaults(df: DataFrame) -> DataFrame:
    """Fill the profile columns with zeros for cards that had no match in a left join to profiles."""
    return df.fillna(0, ["n_normal", *PROFILE_SCHEMA])


def attach_profiles(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join valid transactions to their card's profile, adding ``is_cold`` for cards without normal history."""
    valid = valid_transactions(transactions)
    joined = salted_lookup_join(
        valid, profiles, ["card_id"], spread_by="seq", how="left", like=transactions
    )
    return extend(with_cold_start_defaults(joined), is_cold="n_normal = 0")


def _latest(time_column: str, limit_column: str) -> str:
    """Return SQL equivalent to ``max(struct(time_column, limit_column))``, with nulls ordered first.

    ``max`` over a struct forces a sort aggregate, while ``max`` over a number uses a hash aggregate. The limit is
    therefore packed into the ten decimal places after the time's four.
    """
    null_time_sentinel = "-10000000000000BD"
    null_limit_sentinel = f"{-(2**31) - 1}L"
    packed = f"max(coalesce({time_column}, {null_time_sentinel}) + coalesce({limit_column} - ({null_limit_sentinel}), 0) * 0.00000000000001BD)"
    last_time = f"floor({packed}, 4)"
    return struct_of(
        transaction_time=f"CAST(nullif({last_time}, {null_time_sentinel}) AS {HISTORY_SCHEMA['transaction_time']})",
        card_limit=f"int(nullif(bigint(pmod({packed}, 0.0001BD) * 100000000000000BD), 0) + {null_limit_sentinel})",
    )
