"""JDBC source and sink for relational database tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from cardwarden.plans.actions import cached
from cardwarden.schemas import MAX_STRING_LENGTHS, Schema, cast_exprs
from cardwarden.sources.tables import create_empty_df

_LEDGER_SCHEMA: Schema = {"batch_key": "string"}
_COLUMN_WIDTHS = {**MAX_STRING_LENGTHS, "batch_key": 200}


@dataclass(frozen=True)
class DatabaseTable:
    """A typed database table with exactly-once batch appends from a single writer.

    Executors load a batch into ``<table>_stage`` in parallel. A single transaction then moves it into the target table
    and records its batch key in ``<table>_batches``. All three tables are created if they do not exist.

    Attributes:
        properties: Spark JDBC options, such as ``user``, ``password``, ``batchsize`` and the ``driver`` class.
        connections: Maximum number of concurrent connections per read or write.
        split_by: Integer column used to range-partition reads.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    schema: Schema
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_by: str | None = None

    def exists(self) -> bool:
        """Check whether the table exists under its given, lowercase or uppercase name."""
        db_schema, _, table_name = self.table.replace('"', "").rpartition(".")
        with self._transaction() as connection:
            for fold_case in (str, str.lower, str.upper):
                result_set = connection.getMetaData().getTables(
                    None, fold_case(db_schema) or None, fold_case(table_name), None
                )
                while result_set.next():
                    if result_set.getString("TABLE_NAME") == fold_case(table_name):
                        return True
        return False

    def read(self) -> DataFrame:
        """Read the table with its declared schema. Supports predicate pushdown and column pruning."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self._reader(self.table)
            .options(**self._ranges())
            .load()
            .selectExpr(*cast_exprs(self.schema))
        )

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Append ``df``, cast to the table's schema, unless ``batch_key`` has already been committed."""
        staging_table = f"{self.table}_stage"
        ledger_table = f"{self.table}_batches"
        self._create(ledger_table, _LEDGER_SCHEMA, _get_column_widths(_LEDGER_SCHEMA))
        committed_df = self._reader(ledger_table).load()
        if not committed_df.filter(committed_df["batch_key"] == batch_key).isEmpty():
            return
        self._create(self.table, self.schema, _get_column_widths(self.schema))
        self._create(staging_table, self.schema, widths={})
        with self._transaction() as connection:
            connection.createStatement().executeUpdate(f"DELETE FROM {staging_table}")
        with cached(df.selectExpr(*cast_exprs(self.schema))) as batch_df:
            expected_count = batch_df.count()
            self._insert(batch_df, staging_table)

        with self._transaction() as connection:
            inserted_count = self._move(connection, staging_table)
            if inserted_count != expected_count:
                raise OSError(
                    f"{staging_table} holds {inserted_count} rows, not {expected_count}: a task ran twice; retry the batch"
                )
            ledger_insert = connection.prepareStatement(
                f"INSERT INTO {ledger_table} VALUES (?)"
            )
            ledger_insert.setString(1, batch_key)
            ledger_insert.executeUpdate()

    def _move(self, connection: JavaObject, staging_table: str) -> int:
        """Move staged rows into the target table and return the row count.

        The staging table uses Spark's unbounded string type, which some databases require casting to VARCHAR.
        """
        widths = _get_column_widths(self.schema)
        # Cast to the column width plus one so that oversized strings fail the insert instead of being truncated.
        select_list = ", ".join(
            (
                f"CAST({column} AS VARCHAR({widths[name] + 1}))"
                if name in widths
                else column
            )
            for name, column in zip(
                self.schema,
                self._quoted_columns(connection, staging_table, self.schema),
            )
        )
        columns = ", ".join(self._quoted_columns(connection, self.table, self.schema))
        statement = connection.createStatement()
        inserted_count = statement.executeLargeUpdate(
            f"INSERT INTO {self.table} ({columns}) SELECT {select_list} FROM {staging_table}"
        )
        statement.executeUpdate(f"DELETE FROM {staging_table}")
        return inserted_count

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, **self.properties
        )

    def _create(self, table: str, schema: Schema, widths: dict[str, int]) -> None:
        column_types = ", ".join(
            f"{name} VARCHAR({width})" for name, width in widths.items()
        )
        create_options = (
            {"createTableColumnTypes": column_types} if column_types else {}
        )
        self._insert(create_empty_df(self.spark, schema), table, **create_options)

    def _insert(self, df: DataFrame, table: str, **options: str) -> None:
        properties = {
            "numPartitions": str(self.connections),
            **self.properties,
            **options,
        }
        df.write.jdbc(self.url, table, mode="append", properties=properties)

    def _ranges(self) -> dict[str, str | int]:
        if self.split_by is None:
            return {}
        with self._transaction() as connection:
            (column,) = self._quoted_columns(connection, self.table, [self.split_by])
            result_set = connection.createStatement().executeQuery(
                f"SELECT min({column}), max({column}) FROM {self.table}"
            )
            result_set.next()
            bounds = {
                "lowerBound": result_set.getLong(1),
                "upperBound": result_set.getLong(2),
            }
        return {
            "partitionColumn": self.split_by,
            "numPartitions": self.connections,
            **bounds,
        }

    def _quoted_columns(
        self, connection: JavaObject, table: str, names: Iterable[str]
    ) -> list[str]:
        """Return quoted column names in the database's casing, which depends on how the table was created."""
        actual_names = {
            name.lower(): name for name in self._reader(table).load().columns
        }
        quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{actual_names[name]}{quote}" for name in names]

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if "driver" not in self.properties:
            return java.sql.DriverManager.getConnection(self.url, properties)
        # Use Spark's class loader because JARs added by spark-submit are not visible to DriverManager.
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.properties["driver"])
        )
        return driver_class.newInstance().connect(self.url, properties)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _get_column_widths(schema: Schema) -> dict[str, int]:
    return {
        name: _COLUMN_WIDTHS[name]
        for name, data_type in schema.items()
        if data_type == "string" and name in _COLUMN_WIDTHS
    }
