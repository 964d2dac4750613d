"""Data quality checks on the feeds: late rows, lost or duplicate messages, and malformed verdicts."""

from pyspark.sql import DataFrame

from cardwarden.analytics.alerts import RAISES_ALERT
from cardwarden.config import DEFAULT_THRESHOLDS, WATERMARK_SECONDS, Thresholds
from cardwarden.functions.columns import (
    all_matches,
    extend,
    first_match,
    aliased_columns,
)
from cardwarden.operators.rules import (
    AMOUNT_COUNT_CONDITIONS,
    EVIDENCE_BY_LABEL,
    NORMAL_LABEL,
    RULES,
    Rule,
    label_has_evidence,
)
from cardwarden.operators.validation import valid_transactions
from cardwarden.plans.scratch import materialize
from cardwarden.plans.sequences import Sequences
from cardwarden.schemas import EVIDENCE_SCHEMA

# For row-level rules: conditions the evidence must meet for any row in the window to have triggered the rule.
_RULE_FEASIBILITY_CHECKS = {
    "limit_change": f"last_limit != 0 AND last_limit < {2**31 - 1}",
    "identical": "exists(amounts_window, one -> size(filter(amounts_window, each -> each = one)) >= {identical_rows})",
    "geo": "avg_loc1 != 0 AND avg_loc2 != 0",
    "value": "avg_amount > 0",
}


def late_transactions(
    transactions: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return valid rows whose event time is more than ``delay_seconds`` behind the maximum seen before they arrived."""
    times = valid_transactions(transactions).select(
        "seq", "card_id", "transaction_time"
    )
    # A row that sets the maximum cannot be late, so the running maximum may include the row itself.
    with_latest = (
        Sequences.whole(times, ["seq"], like=transactions)
        .with_running("max", latest="transaction_time")
        .rows
    )
    late = extend(with_latest, watermark_ms=f"latest - {delay_seconds * 1000}").filter(
        "transaction_time < watermark_ms"
    )
    return late.selectExpr(
        "seq", "card_id", "watermark_ms", "watermark_ms - transaction_time AS behind_ms"
    )


def counter_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of counter values that were ``lost`` or ``repeated`` in transit through the broker."""
    values = events.filter("test_data IS NOT NULL").selectExpr(
        "bigint(test_data) AS value"
    )
    counts = materialize(values.groupBy("value").count(), "counter")
    ordered = Sequences.whole(counts, ["value"])
    received = (
        ordered.with_previous("value")
        .with_running("sum", n_repeated="int(count > 1)")
        .rows
    )
    lost = received.filter("value > previous.value + 1").selectExpr(
        "'lost' AS problem",
        "previous.value + 1 AS range_start",
        "value - 1 AS range_end",
        "0L AS n_messages",
    )
    # Gaps and islands: value - n_repeated is constant within a run of consecutive duplicated values.
    duplicates = (
        received.filter("count > 1")
        .groupBy(*aliased_columns(run="value - n_repeated"))
        .agg(
            *aliased_columns(
                problem="'repeated'",
                range_start="min(value)",
                range_end="max(value)",
                n_messages="sum(count)",
            )
        )
    )
    return lost.unionByName(duplicates.drop("run")).selectExpr(
        "problem",
        "range_start",
        "range_end",
        "range_end - range_start + 1 AS n_values",
        "n_messages",
    )


def audit_verdicts(verdicts: DataFrame) -> DataFrame:
    """Validate each verdict's label, flag and evidence, returning one row per violation."""
    is_known = f"anomaly_name IN ({', '.join(map(repr, EVIDENCE_BY_LABEL))})"
    checks = {
        "wrong_flag": f"anomaly != IF(anomaly_name = '{NORMAL_LABEL}', 'N', 'Y')",
        "missing_evidence": " OR ".join(
            f"{label_has_evidence(name)} AND {name} IS NULL" for name in EVIDENCE_SCHEMA
        ),
        "surplus_evidence": " OR ".join(
            f"NOT {label_has_evidence(name)} AND {name} IS NOT NULL"
            for name in EVIDENCE_SCHEMA
        ),
    }
    violations = f"IF({is_known}, {all_matches(checks)}, array('unknown_label'))"
    return verdicts.selectExpr(
        "seq", f"explode({violations}) AS problem", "anomaly_name"
    )


def verify_alert_evidence(
    verdicts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Re-evaluate each published alert's rule against the event and evidence in its message.

    ``grounds`` is ``confirmed``; ``inherited`` if only an earlier row in the window could have triggered the rule;
    ``contradicted`` if the evidence shows that no row in the window could have; or ``unverifiable`` if any evidence
    is missing.
    """
    count_conditions = {**AMOUNT_COUNT_CONDITIONS, "n_same": "amount = own_amount"}
    alerts = extend(
        extend(verdicts.filter(RAISES_ALERT), own_amount="amount"),
        # Only the freq rule reports the window's row count, so assume any other window meets quick_run_rows.
        n_rows=thresholds.fill(
            f"IF({label_has_evidence('no_trx')}, no_trx, {{quick_run_rows}})"
        ),
        **{
            name: thresholds.fill(
                f"size(filter(amounts_window, amount -> {condition}))"
            )
            for name, condition in count_conditions.items()
        },
    )

    def status_sql(rule: Rule) -> str:
        status_conditions = {
            "unverifiable": " OR ".join(f"{name} IS NULL" for name in rule.evidence),
            "contradicted": f"NOT ({rule.window_test or _RULE_FEASIBILITY_CHECKS.get(rule.name, 'true')})",
            "inherited": f"NOT ({rule.row_test or 'true'})",
        }
        return thresholds.fill(
            first_match(status_conditions, otherwise="'confirmed'"),
            statistic=rule.statistic or "",
        )

    when_clauses = " ".join(
        f"WHEN '{rule.label}' THEN {status_sql(rule)}" for rule in RULES
    )
    checked = alerts.selectExpr(
        "seq",
        "card_id",
        "anomaly_name",
        f"CASE anomaly_name {when_clauses} END AS grounds",
    )
    return checked.filter(checked["anomaly_name"].isin([rule.label for rule in RULES]))
