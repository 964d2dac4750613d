"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators.messages import decode_alerts, decode_verdicts
from cardwarden.operators.profiles import build_card_profiles
from cardwarden.operators.scoring import score
from cardwarden.operators.validation import valid_transactions
from cardwarden.operators.windows import CardWindows
from cardwarden.sources.dataset import Dataset


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a raw table from the dataset."""
    return Dataset(spark, folder).table(table_name)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transaction history stored by the detector."""
    return table(spark, folder, "transaction_history")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the analysts' fraud reviews."""
    return table(spark, folder, "fraud_reviews")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build card profiles from the stored history."""
    return build_card_profiles(history(spark, folder))


def archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived transactions, including invalid ones."""
    return table(spark, folder, "card_transactions")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived transactions that pass validation."""
    return valid_transactions(archive(spark, folder))


def windows(spark: SparkSession, folder: str) -> CardWindows:
    """Group valid transactions into ten-second windows by card and arrival time."""
    return CardWindows.of_valid_rows(archive(spark, folder))


def scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score valid transactions against the stored history."""
    return score(windows(spark, folder), profiles(spark, folder))


def verdicts(
    spark: SparkSession, folder: str, with_evidence: bool = False
) -> DataFrame:
    """Decode the published verdicts, skipping malformed messages."""
    return decode_verdicts(table(spark, folder, "verdict_messages"), with_evidence)


def alerts(spark: SparkSession, folder: str, with_evidence: bool = False) -> DataFrame:
    """Decode the published verdicts and return only the alerts."""
    return decode_alerts(table(spark, folder, "verdict_messages"), with_evidence)
