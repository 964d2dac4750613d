"""Tests for folder tables, database tables and topics. Derby is embedded in the test JVM, so no server is needed."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwarden.cli.addresses import Addresses
from cardwarden.jobs.history import compact, repair
from cardwarden.jobs.outcomes import OutcomeTable
from cardwarden.operators.profiles import build_card_profiles
from cardwarden.schemas import (
    HISTORY_SCHEMA,
    INGESTED_TRANSACTION_SCHEMA,
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
)
from cardwarden.sources.database import DatabaseTable
from cardwarden.sources.folders import Folder
from cardwarden.sources.tables import FolderTable, StateTable, get_new_records
from cardwarden.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from cardwarden.streaming.ingest import TransactionIngest
from tests.builders import (
    timestamp_at,
    make_card_message,
    collect_dicts,
    make_df,
    make_history_row,
    make_messages_df,
    make_payment,
    make_verdict_message,
)
from tests.compare import assert_same_rows

COUNTS_SCHEMA = {"key": "bigint", "n": "bigint"}


def make_counts_table(spark, path, **options) -> StateTable:
    def merge_counts(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return StateTable(spark, str(path), COUNTS_SCHEMA, merge_counts, 2, **options)


@pytest.fixture
def database_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "database"])
def history_table(request, spark, tmp_path, database_url):
    if request.param == "folder":
        return FolderTable(spark, f"{tmp_path}/history", HISTORY_SCHEMA)
    return DatabaseTable(
        spark,
        database_url,
        "transactions",
        HISTORY_SCHEMA,
        connections=2,
        split_by="card_id",
    )


def test_append_is_idempotent_and_preserves_schema(spark, history_table):
    assert not history_table.exists() and history_table.read().isEmpty()
    rows = [
        make_history_row(),
        make_history_row(),
        make_history_row(flag=None, card_id=2**40, amount=None),
    ]
    for batch_key in ("first", "first", "second"):
        history_table.append(make_df(spark, rows, HISTORY_SCHEMA), batch_key)
    history_table.append(make_df(spark, [], HISTORY_SCHEMA), "empty")
    assert dict(history_table.read().dtypes) == HISTORY_SCHEMA
    assert_same_rows(history_table.read().collect(), [row.values() for row in rows * 2])
    assert [
        row.n_normal for row in build_card_profiles(history_table.read()).collect()
    ] == [4]


def test_repair_is_idempotent(spark, history_table, tmp_path):
    history_table.append(
        make_df(
            spark, [make_history_row(0), make_history_row(flag="n")], HISTORY_SCHEMA
        ),
        "opening",
    )
    verdicts = [
        *(make_verdict_message(make_payment(seq)) for seq in range(3)),
        make_verdict_message(make_payment(9), flag="n"),
    ]
    quarantine = FolderTable(spark, f"{tmp_path}/quarantine", REJECTED_MESSAGE_SCHEMA)
    for batch_key in ("monday", "tuesday"):
        repair(
            make_df(spark, verdicts, MESSAGE_SCHEMA),
            history_table,
            quarantine,
            batch_key,
        )
        assert dict(history_table.read().groupBy("anomaly_flag").count().collect()) == {
            "N": 3,
            "n": 1,
        }
    assert {row.seq for row in quarantine.read().collect()} == {9}


def test_failed_append_leaves_no_partial_data(spark, history_table):
    valid_df = make_df(
        spark,
        [make_history_row(card_id=card_id) for card_id in range(4)],
        HISTORY_SCHEMA,
    )
    failing_df = valid_df.repartition(4).withColumn(
        "user_id", expr("IF(card_id = 3, raise_error('lost'), user_id)")
    )
    with pytest.raises(Exception, match="lost"):
        history_table.append(failing_df, "batch")
    assert history_table.read().isEmpty()
    history_table.append(valid_df, "batch")
    assert history_table.read().count() == 4


def test_streaming_ingest_creates_and_populates_database_table(
    spark, database_url, tmp_path
):
    feed = FolderTopic(spark, f"{tmp_path}/feed")
    feed.append(
        make_df(
            spark,
            [make_card_message(make_payment(1, 0.1237, amount=99.7))],
            MESSAGE_SCHEMA,
        ),
        "only",
    )
    jdbc_options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    target = DatabaseTable(
        spark, database_url, "copied", INGESTED_TRANSACTION_SCHEMA, jdbc_options
    )
    TransactionIngest(spark, feed, target, None, f"{tmp_path}/job").catch_up()
    assert [tuple(row.values()) for row in collect_dicts(target.read())] == [
        ("1", "1", 50, 20, 99, 1500, timestamp_at(0.123))
    ]


def test_repeated_compaction_leaves_one_file_per_day(spark, tmp_path):
    rows = [make_history_row(seconds) for seconds in (-1, -0.0001, 0, 1)] + [
        make_history_row(transaction_time=None)
    ]
    for _ in range(2):
        manifest_df = compact(
            make_df(spark, rows, HISTORY_SCHEMA).repartition(3), str(tmp_path)
        )
        row_counts = dict(manifest_df.select("event_day", "n_rows").collect())
        assert row_counts == {"2025-03-07": 2, "2025-03-08": 2, "unknown": 1}
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_state_table_upserts_compacts_and_retains_pre_batch_state(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    for batch_id in range(6):
        for _ in range(2):
            table.upsert(
                make_df(
                    spark,
                    [{"key": 0, "n": 1}, {"key": batch_id + 1, "n": 1}],
                    COUNTS_SCHEMA,
                ),
                f"batch-{batch_id}",
            )
        assert (
            dict(table.read(before=f"batch-{batch_id}").collect()).get(0, 0) == batch_id
        )
    assert dict(
        table.read(
            keys=make_df(spark, [{"key": 0}, {"key": 0}], {"key": "bigint"})
        ).collect()
    ) == {0: 6}
    assert len(table.folder.names()) == 2


def test_small_batch_prunes_buckets_and_does_not_rewrite_large_state_table(
    spark, tmp_path
):
    table = make_counts_table(spark, tmp_path, bucket_bytes=200_000)
    update_df = make_df(spark, [{"key": 7, "n": 1}], COUNTS_SCHEMA)
    table.upsert(spark.range(200_000).selectExpr("id AS key", "1 AS n"), "opening")
    for batch_id in range(6):
        table.upsert(update_df, f"batch-{batch_id}")
    pruned_df = table.read(keys=update_df.select("key"))
    assert pruned_df.collect() == [(7, 7)] and table.read(
        before="batch-5", keys=update_df.select("key")
    ).collect() == [(7, 6)]
    full_scan_files, pruned_scan_files = (
        [path for path in df.inputFiles() if "whole" in path]
        for df in (table.read(), pruned_df)
    )
    assert (
        len(pruned_scan_files) == 1
        and len(full_scan_files) > 3
        and all("batch-0" in path for path in full_scan_files)
    )
    assert table.read().count() == 200_000


def test_get_new_records_pushes_batch_id_range_down_to_ledger_scan(
    spark, tmp_path, capsys
):
    ledger = FolderTable(spark, str(tmp_path), {"id": "bigint"})
    ledger.append(spark.range(100), "first")
    new_records_df = get_new_records(
        ledger.read(), spark.range(98, 101).union(spark.range(100, 101)), "id"
    )
    new_records_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,98)" in capsys.readouterr().out
        and new_records_df.collect() == [(100,)]
    )


def test_does_not_delete_data_written_by_other_runs(spark, tmp_path):
    for batch_id in range(4):
        make_counts_table(spark, tmp_path).replace(
            make_df(spark, [{"key": 0, "n": batch_id}], COUNTS_SCHEMA),
            f"batch-{batch_id}",
        )
    Folder(spark, str(tmp_path)).withdraw(sorted(os.listdir(tmp_path))[0])
    assert len(os.listdir(tmp_path)) == 4


def test_older_review_does_not_overwrite_newer_decision(spark, tmp_path):
    table = OutcomeTable(spark, str(tmp_path))
    deliveries = [(2, 50, True), (3, 10, False), (4, 90, None), (3, 10, False)]
    for batch_id, (review_id, seconds, is_fraud) in enumerate(deliveries):
        review = {
            "review_id": review_id,
            "seq": 1,
            "reviewed_at": timestamp_at(seconds),
            "is_fraud": is_fraud,
        }
        table.merge(make_df(spark, [review], REVIEW_SCHEMA), f"delivery-{batch_id}")
    (outcome,) = collect_dicts(table.read(make_df(spark, [make_payment(1)])))
    assert (outcome["is_fraud"], outcome["decided_at"], outcome["n_reviews"]) == (
        True,
        timestamp_at(50),
        3,
    )


def test_kafka_records_map_to_messages_with_unique_increasing_seq(spark):
    records_df = to_kafka_records(
        make_messages_df(spark, ['{"memo": "żé"}'])
    ).selectExpr(
        "value",
        "timestamp_seconds(5) AS timestamp",
        "inline(array((0, 0L), (1, 0L), (0, 1L))) AS (partition, offset)",
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    first, other_partition, second = messages_df.collect()
    assert (
        first.payload == '{"memo": "żé"}'
        and first.seq < other_partition.seq < second.seq
    )


def test_kafka_read_options_set_starting_offsets_and_rate_limit(spark):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "cards",
        "earliest",
        500,
        {"kafka.group.id": "detector"},
    )
    assert topic.read_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "cards",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "detector",
    }
    with pytest.raises(ValueError, match="start must be"):
        KafkaTopic(spark, "broker.example:9092", "cards", "middle")


def test_kafka_consumer_group_is_configurable_per_source(spark):
    resolver = Addresses(spark, kafka={"kafka.group.id": "shared"})
    topics = [
        resolver.topic("kafka://broker.example:9092/cards", group=group)
        for group in ("detector", None)
    ]
    assert [topic.read_options["kafka.group.id"] for topic in topics] == [
        "detector",
        "shared",
    ]
    with pytest.raises(ValueError, match="group"):
        resolver.topic("kafka://broker.example:9092/cards", group="../detector")


def test_slowest_kafka_partition_holds_back_watermark(spark):
    records_df = spark.sql(
        "VALUES (0, 0L, 50), (0, 1L, 60), (1, 0L, 99), (1, 1L, 20) AS t(partition, offset, seconds)"
    )
    batch_df = from_kafka_records(
        records_df.selectExpr(
            "*", "timestamp_seconds(seconds) AS timestamp", "X'' AS value"
        )
    )
    topic = KafkaTopic(spark, "broker.example:9092", "cards", messages_per_batch=4)
    assert topic.unread_from(batch_df, "arrived_at") == 20_000_000
