"""Ingestion queries: decoding, validation, quarantine and publishing."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.jobs import intake
from cardwarden.operators import messages
from cardwarden.plans.scratch import create_scratch_folder
from cardwarden.queries import inputs
from cardwarden.schemas import EVENT_SCHEMA
from cardwarden.sources.topics import FolderTopic


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the card messages that are valid for scoring into typed transactions."""
    return messages.decode_transactions(inputs.table(spark, folder, "card_messages"))


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine card messages that cannot be scored and return them with their payload and rejection reason."""
    return intake.validate_card_messages(
        inputs.table(spark, folder, "card_messages"), _create_scratch_table_path(spark)
    ).refused


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive's valid and rejected rows and return each row's validation status and rejection reason."""
    valid_df, rejected_df = intake.validate_transactions(
        inputs.archive(spark, folder), _create_scratch_table_path(spark)
    )
    return rejected_df.selectExpr(
        "seq", "false AS is_valid", "field", "reason"
    ).unionByName(
        valid_df.selectExpr("seq", "true AS is_valid"), allowMissingColumns=True
    )


def source_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Load published verdicts into a typed table and return it, quarantining malformed messages."""
    return intake.validate_verdict_messages(
        inputs.table(spark, folder, "verdict_messages"),
        _create_scratch_table_path(spark),
    ).accepted


def sink_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive as JSON messages, then read them back and decode them."""
    scratch_dir = create_scratch_folder(spark, "publish")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    archive_df = inputs.archive(spark, folder)
    intake.publish_transactions(
        archive_df, topic, f"{scratch_dir}/quarantine", "archive"
    )
    return messages.decode_transactions(topic.read()).select(*EVENT_SCHEMA)


def _create_scratch_table_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'intake')}/sorted"
