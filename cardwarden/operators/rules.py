"""The ten detection rules, shared by the batch and streaming jobs.

A row *hits* a rule if it meets the rule's conditions. It is *flagged* if it or an earlier row of its window hits the
rule. Its *label* is the first rule, in priority order, that flags it.
"""

import re
from dataclasses import dataclass, field, replace

from cardwarden.config import DEFAULT_THRESHOLDS, Thresholds
from cardwarden.functions.columns import first_match
from cardwarden.schemas import PROFILE_SCHEMA

NORMAL_LABEL = "none"


@dataclass(frozen=True)
class Rule:
    """A detection rule, hit when both its conditions hold. They are SQL templates over the names in ``Thresholds``.

    Attributes:
        name: the short name; the label appends ``_anomaly_flag``.
        evidence: the evidence columns reported in a verdict with this label.
        row_test: a condition on the row, its ``n_same`` and the card's profile.
        window_test: a condition that is the same for all rows of a window.
        statistic: the window statistic substituted for ``{statistic}`` in ``window_test``.
        uses_profile: whether the outcome depends on the card's history.
    """

    name: str
    evidence: tuple[str, ...]
    row_test: str | None = None
    window_test: str | None = None
    statistic: str | None = None
    uses_profile: bool = False

    @property
    def label(self) -> str:
        """The ``anomaly_name`` assigned when this is the highest-priority rule to flag a row."""
        return f"{self.name}_anomaly_flag"


# In priority order.
RULES = (
    Rule(
        "limit_change",
        evidence=("avg_amount", "last_limit"),
        row_test="last_limit != 0 AND last_limit < card_limit"
        " AND amount > {raised_limit_share} * card_limit AND amount < card_limit",
        uses_profile=True,
    ),
    Rule(
        "close_to_limit",
        evidence=("avg_amount", "avg_time", "avg_diffs"),
        row_test="amount > {near_limit_share} * card_limit AND amount < card_limit",
        window_test="n_rows >= {quick_run_rows} AND {statistic} < {quick_gap_share} * avg_time",
        statistic="avg_diffs",
        uses_profile=True,
    ),
    Rule(
        "freq", evidence=("avg_amount", "no_trx"), window_test="n_rows >= {freq_rows}"
    ),
    Rule("limit", evidence=("avg_amount",), row_test="amount > card_limit"),
    Rule(
        "micro",
        evidence=("avg_amount", "amounts_window"),
        window_test="{statistic} >= {micro_rows}",
        statistic="n_micro",
    ),
    Rule(
        "card_copy",
        evidence=("avg_amount", "max_diff"),
        window_test="{statistic} > {jump_degrees}",
        statistic="max_diff",
    ),
    Rule(
        "rounded",
        evidence=("avg_amount", "amounts_window"),
        window_test="{statistic} >= {rounded_rows}",
        statistic="n_rounded",
    ),
    Rule(
        "identical",
        evidence=("avg_amount", "amounts_window", "count"),
        row_test="n_same >= {identical_rows}",
    ),
    Rule(
        "geo",
        evidence=("avg_loc1", "avg_loc2"),
        row_test="avg_loc1 != 0 AND avg_loc2 != 0"
        " AND greatest(abs(location_1 - avg_loc1), abs(location_2 - avg_loc2)) > {geo_degrees}",
        uses_profile=True,
    ),
    Rule(
        "value",
        evidence=("avg_amount",),
        row_test="avg_amount > 0 AND amount > {value_multiple} * avg_amount",
        uses_profile=True,
    ),
)
RULE_BY_NAME = {rule.name: rule for rule in RULES}
EVIDENCE_BY_LABEL = {
    **{rule.label: rule.evidence for rule in RULES},
    NORMAL_LABEL: ("avg_amount", "last_limit"),
}

# The conditions on ``amount`` for the two count statistics.
AMOUNT_COUNT_CONDITIONS = {
    "n_micro": "amount <= {micro_amount}",
    "n_rounded": "amount % {round_amount} = 0",
}

# Aggregates over a window's rows. Each row provides ``n_rows`` and its ``previous`` row.
WINDOW_STATISTIC_EXPRS = {
    **{
        name: f"count_if({condition})"
        for name, condition in AMOUNT_COUNT_CONDITIONS.items()
    },
    "avg_diffs": "avg(IF(n_rows >= {quick_run_rows}, transaction_time - previous.transaction_time, 0))",
    "max_diff": "max(greatest({step}, 0))",
}


def label_has_evidence(column: str) -> str:
    """Return a SQL predicate that is true where ``anomaly_name`` is a label that reports this evidence column."""
    labels = ", ".join(
        f"'{label}'"
        for label, evidence_columns in EVIDENCE_BY_LABEL.items()
        if column in evidence_columns
    )
    return f"anomaly_name IN ({labels})"


@dataclass
class RuleBook:
    """Compiles the rules to SQL for the given thresholds and registers the required window aggregates in ``totals``.

    ``CardWindows`` computes these aggregates together, so any mix of rules, thresholds and profiles takes one pass.
    """

    thresholds: Thresholds = DEFAULT_THRESHOLDS
    totals: dict[str, str] = field(default_factory=dict)
    profile_prefix: str = ""

    def under(self, **changes: float | bool) -> "RuleBook":
        """Return a copy that shares ``totals`` and overrides the given thresholds."""
        return replace(self, thresholds=replace(self.thresholds, **changes))

    def against(self, profile_prefix: str) -> "RuleBook":
        """Return a copy that shares ``totals`` and reads the profile from columns with the given prefix."""
        return replace(self, profile_prefix=profile_prefix)

    def total(self, agg_expr: str) -> str:
        """Register an aggregate over the row's window and return its column name."""
        return self.totals.setdefault(agg_expr, f"_total_{len(self.totals)}")

    def statistic(self, name: str) -> str:
        """Register one of ``WINDOW_STATISTIC_EXPRS`` and return its column name."""
        return self.total(
            self.thresholds.fill(WINDOW_STATISTIC_EXPRS[name], step=self.step)
        )

    @property
    def step(self) -> str:
        """SQL for the largest coordinate change since the previous row, in degrees."""
        deltas = [f"{axis} - previous.{axis}" for axis in ("location_1", "location_2")]
        if self.thresholds.jumps_any_direction:
            deltas = [f"abs({delta})" for delta in deltas]
        return f"greatest({', '.join(deltas)})"

    def small_window(self, value_expr: str) -> str:
        """Return SQL that collects ``value_expr`` into an ordered array, empty for windows that hit the freq rule."""
        element_expr = (
            f"IF({self.hit('freq')}, NULL, struct(position, {value_expr} AS value))"
        )
        return f"sort_array({self.total(f'collect_list({element_expr})')}).value"

    def hit(self, name: str) -> str:
        """Return a SQL predicate that is true where the row itself meets the rule's conditions."""
        rule = RULE_BY_NAME[name]
        return f"({self._window_test(rule)} AND {self._fill(rule.row_test or 'true')})"

    def flag(self, name: str) -> str:
        """Return a SQL predicate for the rows the rule flags. Sticky flags apply from the window's first hit on."""
        rule = RULE_BY_NAME[name]
        if rule.row_test is None or not self.thresholds.sticky:
            return self.hit(name)
        first_hit = self.total(f"min(IF({self._fill(rule.row_test)}, position, NULL))")
        return f"({self._window_test(rule)} AND (position >= {first_hit}) IS TRUE)"

    def label(self) -> str:
        """Return the SQL expression for the row's ``anomaly_name``."""
        return first_match(
            {rule.label: self.flag(rule.name) for rule in RULES},
            otherwise=f"'{NORMAL_LABEL}'",
        )

    def _window_test(self, rule: Rule) -> str:
        statistic = self.statistic(rule.statistic) if rule.statistic else ""
        return self._fill(rule.window_test or "true", statistic=statistic)

    def _fill(self, template: str, **extra_params: str) -> str:
        return re.sub(
            rf"\b(?=({'|'.join(PROFILE_SCHEMA)})\b)",
            self.profile_prefix,
            self.thresholds.fill(template, **extra_params),
        )
