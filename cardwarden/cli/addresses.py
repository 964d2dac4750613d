"""Resolve command-line addresses to topics and tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardwarden.schemas import Schema
from cardwarden.sources.database import DatabaseTable
from cardwarden.sources.tables import FolderTable, Table, create_empty_df
from cardwarden.sources.topics import FolderTopic, KafkaTopic

_KAFKA_PREFIX = "kafka://"
_JDBC_PREFIX = "jdbc:"


@dataclass(frozen=True)
class Addresses:
    """Resolves addresses using a Spark session and the JDBC and Kafka connector options."""

    spark: SparkSession
    jdbc: dict[str, str] = field(default_factory=dict, repr=False)
    kafka: dict[str, str] = field(default_factory=dict, repr=False)

    def topic(
        self,
        address: str,
        start_position: str = "earliest",
        batch_limit: int | None = None,
        group: str | None = None,
    ) -> FolderTopic | KafkaTopic:
        """Resolve an address to a Kafka or folder-backed topic of JSON messages."""
        if not address.startswith(_KAFKA_PREFIX):
            return FolderTopic(
                self.spark,
                address,
                start=start_position,
                files_per_batch=batch_limit,
                group=group,
            )
        servers, _, topic = address.removeprefix(_KAFKA_PREFIX).partition("/")
        if not (servers and topic):
            raise ValueError(
                f"a Kafka address has the form {_KAFKA_PREFIX}SERVERS/TOPIC"
            )
        return KafkaTopic(
            self.spark, servers, topic, start_position, batch_limit, self.kafka, group
        )

    def table(self, address: str, schema: Schema) -> Table:
        """Resolve an address to a JDBC or folder-backed table, which need not exist yet."""
        if not address.startswith(_JDBC_PREFIX):
            return FolderTable(self.spark, address, schema)
        url, _, table_name = address.rpartition("#")
        if not (url and table_name):
            raise ValueError("a database address has the form JDBC_URL#TABLE_NAME")
        partition_column = "card_id" if schema.get("card_id") == "bigint" else None
        return DatabaseTable(
            self.spark, url, table_name, schema, self.jdbc, split_by=partition_column
        )

    def read(self, address: str | None, schema: Schema) -> DataFrame:
        """Read a table that must already exist, or return an empty DataFrame if ``address`` is None."""
        if address is None:
            return create_empty_df(self.spark, schema)
        table = self.table(address, schema)
        if not table.exists():
            # Report only the table name, since a JDBC URL may contain a password.
            raise FileNotFoundError(address.rpartition("#")[2])
        return table.read()
