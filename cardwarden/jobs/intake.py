"""Validate raw input, quarantine invalid records, and republish archived transactions as messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwarden.operators.messages import (
    encode_transactions,
    read_card_messages,
    read_verdict_messages,
)
from cardwarden.operators.validation import (
    accepted,
    check_transactions,
    raise_if_invalid,
    refused,
    valid_transactions,
)
from cardwarden.plans.actions import run_concurrently
from cardwarden.plans.scratch import save
from cardwarden.schemas import (
    REJECTED_MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
    Schema,
)
from cardwarden.sources.tables import Sink

REJECTED_TRANSACTION: Schema = {
    **TRANSACTION_SCHEMA,
    "field": "string",
    "reason": "string",
}


class ValidationResult(NamedTuple):
    """The valid and rejected records written by a validation job."""

    accepted: DataFrame
    refused: DataFrame


def validate_transactions(
    transactions: DataFrame, output: str, strict: bool = False
) -> ValidationResult:
    """Write valid transactions, and rejected ones with their error. If ``strict``, raise on any invalid row instead."""
    validated = check_transactions(transactions)
    if strict:
        raise_if_invalid(validated)
    return _write_by_status(validated, output, TRANSACTION_SCHEMA, REJECTED_TRANSACTION)


def validate_card_messages(messages: DataFrame, output: str) -> ValidationResult:
    """Write valid card messages as typed transactions, and rejected ones with their payload and error."""
    return _write_by_status(
        read_card_messages(messages),
        output,
        TRANSACTION_SCHEMA,
        REJECTED_MESSAGE_SCHEMA,
    )


def validate_verdict_messages(messages: DataFrame, output: str) -> ValidationResult:
    """Write valid verdict messages as typed rows, and malformed ones with their payload and error."""
    return _write_by_status(
        read_verdict_messages(messages), output, VERDICT_SCHEMA, REJECTED_MESSAGE_SCHEMA
    )


def quarantine_invalid(transactions: DataFrame, path: str) -> DataFrame:
    """Write invalid transactions to ``path``, each with its validation error."""
    return save(refused(check_transactions(transactions)), path)


def publish_transactions(
    transactions: DataFrame, topic: Sink, quarantine_path: str, batch_key: str
) -> None:
    """Publish each valid transaction as a JSON message, so an archive can be replayed through the streaming jobs."""
    run_concurrently(
        transactions.sparkSession,
        lambda: quarantine_invalid(transactions, quarantine_path),
        lambda: topic.append(
            encode_transactions(valid_transactions(transactions)), batch_key
        ),
    )


def _write_by_status(
    validated: DataFrame, output: str, accepted_schema: Schema, rejected_schema: Schema
) -> ValidationResult:
    """Write all records in one pass to the ``status=accepted`` and ``status=refused`` partitions of a new table."""
    select_exprs = [
        (
            name
            if name in accepted_schema
            else f"IF(reason IS NULL, NULL, {name}) AS {name}"
        )
        for name in {**accepted_schema, **rejected_schema}
    ]
    with_status = validated.selectExpr(
        *select_exprs, "IF(reason IS NULL, 'accepted', 'refused') AS status"
    )
    with_status.write.partitionBy("status").parquet(output)
    stored = with_status.sparkSession.read.schema(with_status.schema).parquet(output)
    return ValidationResult(
        accepted(stored.filter("status = 'accepted'")).select(*accepted_schema),
        stored.filter("status = 'refused'").select(*rejected_schema),
    )
