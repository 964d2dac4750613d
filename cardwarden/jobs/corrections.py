"""Apply corrections to an append-only history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cardwarden.functions.columns import extend, aliased_columns
from cardwarden.plans.reshape import repeat_rows
from cardwarden.plans.sizes import MAX_BROADCAST_ROWS, get_task_count
from cardwarden.schemas import EVENT_SCHEMA, HISTORY_SCHEMA, cast_exprs
from cardwarden.sources.tables import FolderTable, Table

# Null-safe join key: identical rows have identical hashes. Collisions only cause a little extra work.
_ROW_HASH = f"xxhash64({', '.join(HISTORY_SCHEMA)})"


class CorrectableHistory:
    """A file- or database-backed history ``table`` with a merge-on-read correction ledger at ``ledger_path``.

    History rows have no primary key and duplicates are valid, so the ledger records how many copies of a row to add or
    remove. Each correction is one atomic write, regardless of how many files or database rows it affects.
    ``jobs.history.compact`` materializes the result of ``read`` as a plain table.
    """

    def __init__(self, spark: SparkSession, table: Table, ledger_path: str) -> None:
        self.table = table
        self.ledger = FolderTable(
            spark, ledger_path, {**HISTORY_SCHEMA, "copies": "bigint"}
        )

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Append a batch to the underlying table."""
        self.table.append(df, batch_key)

    def exists(self) -> bool:
        """Return whether the underlying table exists."""
        return self.table.exists()

    def read(self) -> DataFrame:
        """Return the history with corrections applied. Only rows whose hash matches a ledger entry are aggregated."""
        if not self.ledger.folder.names():
            return self.table.read()
        ledger = self.ledger.read()
        history = self._marked(self.table.read(), ledger)
        row_counts = (
            history.filter("is_named")
            .selectExpr(*HISTORY_SCHEMA, "1L AS copies")
            .union(ledger)
        )
        corrected = repeat_rows(
            row_counts.groupBy(*HISTORY_SCHEMA).agg(
                *aliased_columns(copies="sum(copies)")
            ),
            "copies",
        )
        return (
            history.filter("is_named IS NULL").select(*HISTORY_SCHEMA).union(corrected)
        )

    def correct(
        self, inserts: DataFrame, flag_updates: DataFrame, name: str
    ) -> DataFrame:
        """Insert rows, update flags, and return the affected card IDs. Idempotent for a given correction ``name``.

        Each row of ``flag_updates`` is a current history row plus its ``new_flag``, and updates one copy of that
        row if any remain. Rows inserted by the same correction keep their flags.
        """
        if self.ledger.batch(name) is None:
            updates = flag_updates.selectExpr(
                *cast_exprs(HISTORY_SCHEMA), "new_flag"
            ).filter("NOT new_flag <=> anomaly_flag")
            stored = self._marked(self.read(), updates).filter("is_named")
            deltas = _cap_to_stored_copies(updates, stored).selectExpr(
                *EVENT_SCHEMA,
                "stack(2, anomaly_flag, -copies, new_flag, copies) AS (anomaly_flag, copies)",
            )
            self.ledger.append(
                deltas.union(
                    inserts.selectExpr(*cast_exprs(HISTORY_SCHEMA), "1L AS copies")
                ),
                name,
            )
        return self.ledger.batch(name).select("card_id").distinct()

    def _marked(self, df: DataFrame, corrections: DataFrame) -> DataFrame:
        """Add ``is_named``: true where the row hash matches a row in ``corrections``, null otherwise.

        Small correction sets are broadcast. Larger ones use a shuffle join with an explicit partition count. Otherwise
        AQE could switch to a broadcast join after the shuffle, leaving one task to read all the shuffle output from
        the table's largest files.
        """
        df = extend(df, digest=_ROW_HASH)
        hashes = corrections.selectExpr(f"{_ROW_HASH} AS digest", "true AS is_named")
        if (n_corrections := corrections.count()) <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(hashes.distinct()), "digest", "left")
        n_partitions = get_task_count(
            df.sparkSession, self.table.read().count() + n_corrections
        )
        hashes = hashes.repartition(n_partitions, "digest").distinct()
        return df.repartition(n_partitions, "digest").join(
            hashes.hint("shuffle_hash"), "digest", "left"
        )


def _cap_to_stored_copies(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the ``copies`` to update per row and ``new_flag``, capping each row's total at its stored count."""
    combined = updates.selectExpr(
        *HISTORY_SCHEMA, "new_flag", "1 AS asked", "0 AS in_stock"
    ).union(stored.selectExpr(*HISTORY_SCHEMA, "NULL", "0", "1"))
    counts = combined.groupBy(*HISTORY_SCHEMA, "new_flag").agg(
        *aliased_columns(asked="sum(asked)", in_stock="sum(in_stock)")
    )
    partition_clause = f"PARTITION BY {', '.join(HISTORY_SCHEMA)}"
    remaining_expr = f"sum(in_stock) OVER ({partition_clause}) - sum(asked) OVER ({partition_clause} ORDER BY new_flag) + asked"
    return extend(counts, copies=f"least(asked, {remaining_expr})").filter("copies > 0")
