"""Access to a folder of input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwarden import schemas
from cardwarden.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "card_transactions": schemas.TRANSACTION_SCHEMA,
    "card_messages": schemas.MESSAGE_SCHEMA,
    "transaction_history": schemas.HISTORY_SCHEMA,
    "verdict_messages": schemas.MESSAGE_SCHEMA,
    "counter_messages": schemas.MESSAGE_SCHEMA,
    "fraud_reviews": schemas.REVIEW_SCHEMA,
    "cards": schemas.CARD_SCHEMA,
    "card_holders": schemas.CARD_HOLDER_SCHEMA,
    "anomaly_labels": schemas.LABEL_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self._path(name)
        )

    def feed(self, name: str) -> FolderTopic:
        """Return a table as a streaming source with all its rows as the backlog."""
        topic = FolderTopic(self.spark, self._path(name), TABLE_SCHEMAS[name])
        if not topic.exists():
            raise FileNotFoundError(topic.folder.path)
        return topic

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"
