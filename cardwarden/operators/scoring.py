"""Apply the rules to card windows, producing one verdict per transaction or the underlying flags and statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.config import BY_ARRIVAL, DEFAULT_THRESHOLDS, Thresholds, Windowing
from cardwarden.functions.columns import extend, first_match, aliased_columns
from cardwarden.operators.profiles import attach_profiles
from cardwarden.operators.rules import (
    NORMAL_LABEL,
    RULE_BY_NAME,
    RULES,
    RuleBook,
    label_has_evidence,
)
from cardwarden.operators.windows import CARD_WINDOW_KEYS, CardWindows, with_window
from cardwarden.schemas import EVIDENCE_SCHEMA, PROFILE_SCHEMA, TRANSACTION_SCHEMA

# The rules that depend only on the row and the card's profile, in priority order.
INSTANT_RULES = ("limit_change", "limit", "geo", "value")


def score(
    windows: CardWindows,
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep: Sequence[str] = tuple(TRANSACTION_SCHEMA),
    with_profile: bool = False,
) -> DataFrame:
    """Return one verdict per transaction: ``anomaly_name``, ``anomaly`` (Y or N) and the evidence for that label.

    ``with_profile`` adds a ``profile`` struct holding the full profile that the row's window was scored against.
    """
    rule_book = RuleBook(thresholds)
    verdict_exprs = {
        "anomaly_name": rule_book.label(),
        **window_evidence_exprs(rule_book),
    }
    passthrough_columns = dict.fromkeys(
        [*keep, "window_start", "n_rows", *["n_normal"] * with_profile, *PROFILE_SCHEMA]
    )
    return to_verdicts(
        windows.per_row(rule_book, list(passthrough_columns), verdict_exprs, profiles),
        keep,
        with_profile,
    )


def window_evidence_exprs(rule_book: RuleBook) -> dict[str, str]:
    """Return the SQL expressions for window-level evidence.

    All rules that report the window's amounts have lower priority than freq, so large windows skip collecting them.
    """
    return {
        "avg_diffs": rule_book.statistic("avg_diffs"),
        "max_diff": rule_book.statistic("max_diff"),
        "amounts_window": rule_book.small_window("amount"),
    }


def to_verdicts(
    labelled: DataFrame, keep: Sequence[str], with_profile: bool
) -> DataFrame:
    """Project labelled rows to verdicts, nulling any evidence that the label does not report.

    The input must include the profile columns and those from ``window_evidence_exprs``.
    """
    return extend(labelled, no_trx="n_rows", count="n_rows").selectExpr(
        *keep,
        "window_start",
        "anomaly_name",
        f"IF(anomaly_name = '{NORMAL_LABEL}', 'N', 'Y') AS anomaly",
        *(
            f"IF({label_has_evidence(name)}, {name}, NULL) AS {name}"
            for name in EVIDENCE_SCHEMA
        ),
        *[f"struct(n_normal, {', '.join(PROFILE_SCHEMA)}) AS profile"] * with_profile,
    )


def compute_all_flags(
    windows: CardWindows,
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each transaction's ten flags, ignoring priority, and whether it only inherited them from earlier rows."""
    rule_book = RuleBook(thresholds)
    flag_exprs = {f"{rule.name}_flag": rule_book.flag(rule.name) for rule in RULES}
    hit_count_expr = " + ".join(f"int({rule_book.hit(rule.name)})" for rule in RULES)
    flags = windows.per_row(
        rule_book, ["seq"], {**flag_exprs, "n_own_hits": hit_count_expr}, profiles
    )
    return extend(
        flags, inherited_only=f"n_own_hits = 0 AND ({' OR '.join(flag_exprs)})"
    )


def compute_window_features(
    windows: CardWindows, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the per-window statistics that the rules use."""
    rule_book = RuleBook(thresholds)
    feature_exprs = {
        "n_micro": rule_book.statistic("n_micro"),
        "n_rounded": rule_book.statistic("n_rounded"),
        "max_repeats": rule_book.total("max(n_same)"),
        "avg_diffs": rule_book.statistic("avg_diffs"),
        "max_diff": rule_book.statistic("max_diff"),
    }
    return windows.per_window(rule_book, feature_exprs)


def get_flagged_rows(
    windows: CardWindows,
    rule_name: str,
    keep: Sequence[str],
    profiles: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rows that one rule flags, regardless of other rules, with its statistic (if any) and ``own_hit``."""
    rule = RULE_BY_NAME[rule_name]
    rule_book = RuleBook(thresholds)
    if rule.uses_profile and profiles is None:
        raise ValueError(f"the {rule_name} rule needs card profiles")
    columns = (
        {rule.statistic: rule_book.statistic(rule.statistic)} if rule.statistic else {}
    )
    columns |= {
        "own_hit": rule_book.hit(rule_name),
        "flagged": rule_book.flag(rule_name),
    }
    return (
        windows.per_row(rule_book, ["seq", "card_id", *keep], columns, profiles)
        .filter("flagged")
        .drop("flagged")
    )


def get_flagged_amounts(
    windows: CardWindows, rule_name: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the windows that the micro or the rounded rule flags, each with all its amounts in order.

    Windows are filtered on their counts first, so amounts are collected only for the flagged ones.
    """
    statistic = RULE_BY_NAME[rule_name].statistic
    rule_book = RuleBook(thresholds)
    columns = {
        statistic: rule_book.statistic(statistic),
        "flagged": rule_book.hit(rule_name),
    }
    flagged_rows = windows.per_row(
        rule_book, [*CARD_WINDOW_KEYS, "position", "amount"], columns
    ).filter("flagged")
    agg_exprs = {
        "n_rows": "count(*)",
        statistic: f"max({statistic})",
        "amounts_window": "sort_array(collect_list(struct(position, amount))).amount",
    }
    return flagged_rows.groupBy(*CARD_WINDOW_KEYS).agg(*aliased_columns(**agg_exprs))


def get_location_jump_windows(
    windows: CardWindows, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the windows that the card_copy rule flags, with the largest location jump and its first ``seq``."""
    rule_book = RuleBook(thresholds)
    largest_jump = rule_book.total(f"min(struct(-greatest({rule_book.step}, 0), seq))")
    columns = {
        "max_diff": rule_book.statistic("max_diff"),
        "jump_seq": f"{largest_jump}.seq",
        "flagged": rule_book.hit("card_copy"),
    }
    return windows.per_window(rule_book, columns).filter("flagged").drop("flagged")


def get_high_frequency_windows(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    windowing: Windowing = BY_ARRIVAL,
) -> DataFrame:
    """Return the windows that the freq rule flags. Counting needs no sort, so this is a plain aggregation."""
    windows = with_window(transactions, windowing).groupBy(*CARD_WINDOW_KEYS)
    window_counts = windows.agg(
        *aliased_columns(n_rows="count(*)", first_seq="min(seq)", last_seq="max(seq)")
    )
    return window_counts.filter(RuleBook(thresholds).hit("freq")).withColumnRenamed(
        "n_rows", "no_trx"
    )


def get_instant_alerts(
    transactions: DataFrame,
    profiles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return transactions that hit any of ``INSTANT_RULES``, labelled by priority, without waiting for a window."""
    rule_book = RuleBook(thresholds)
    label_expr = first_match(
        {RULE_BY_NAME[name].label: rule_book.hit(name) for name in INSTANT_RULES}
    )
    labelled = attach_profiles(transactions, profiles).selectExpr(
        *transactions.columns, f"{label_expr} AS anomaly_name"
    )
    return labelled.filter("anomaly_name IS NOT NULL")
