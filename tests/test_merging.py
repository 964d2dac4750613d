"""Tests that compacting a stream's batches preserves a table's rows, including across failures and retries."""

import os

import pytest

from cardwarden.schemas import MESSAGE_SCHEMA
from cardwarden.sources import merging
from cardwarden.sources.folders import Folder
from cardwarden.sources.merging import MERGE_EVERY_SETTING, BatchRange
from cardwarden.sources.tables import FolderTable
from cardwarden.sources.topics import FolderTopic
from cardwarden.streaming.stateful import MessageDeduplicator
from tests.builders import make_card_message, make_df, make_payment, settings

ID_SCHEMA = {"id": "bigint"}


def append(table: FolderTable, batch_ids, stream: str = "a") -> None:
    for batch_id in batch_ids:
        table.append(
            table.spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"{stream}.{batch_id:010d}",
        )


def list_batch_ranges(table: FolderTable) -> list[tuple[int, int]]:
    return [
        batch_range[1:]
        for batch_range in map(BatchRange.parse, table.folder.names())
        if batch_range
    ]


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_closed_periods_are_compacted_in_tiers_and_appends_are_idempotent(
    spark, tmp_path
):
    table = FolderTable(spark, str(tmp_path), ID_SCHEMA, merge_every=3)
    batch_ids = [0, 1, 2, 3, 5, 7, 9, 10, 12, 13]
    append(table, [1], stream="b")
    table.append(spark.range(100, 101), "repair-2.1-final")
    append(table, [*batch_ids, 1, 13])
    assert (
        list_batch_ranges(table) == [(0, 7), (9, 10), (12, 12), (13, 13), (1, 1)]
        and len(os.listdir(tmp_path)) == 6
    )
    assert (
        ids(table.read())
        == ids(spark.read.parquet(str(tmp_path)))
        == sorted([*batch_ids, 1, 100])
    )


def test_failed_compaction_and_retry_cause_no_duplicates_or_data_loss(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "retire", fail)
        append(FolderTable(spark, str(tmp_path), ID_SCHEMA, merge_every=2), range(3))
    reader = FolderTable(spark, str(tmp_path), ID_SCHEMA)
    assert list_batch_ranges(reader) == [(0, 0), (0, 1), (1, 1), (2, 2)] and ids(
        reader.read()
    ) == [0, 1, 2]

    append(FolderTable(spark, str(tmp_path), ID_SCHEMA, merge_every=2), range(2, 7))
    assert list_batch_ranges(reader) == [(0, 1), (2, 2), (3, 3), (4, 5), (6, 6)]
    assert (
        ids(reader.read()) == ids(spark.read.parquet(str(tmp_path))) == list(range(7))
    )
    assert len(list(tmp_path.glob("_superseded-*"))) == 2


def test_large_batches_are_not_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merging, "MAX_MERGED_BYTES", 1)
    append(
        table := FolderTable(spark, str(tmp_path), ID_SCHEMA, merge_every=2), range(3)
    )
    assert list_batch_ranges(table) == [(0, 0), (1, 1), (2, 2)]


def test_reads_single_file_table(spark, sample_data):
    assert (
        FolderTable(
            spark, f"{sample_data}/card_messages.parquet", MESSAGE_SCHEMA, merge_every=2
        )
        .read()
        .count()
        > 0
    )


def test_job_deduplicates_against_compacted_output_and_feed_is_not_compacted(
    spark, tmp_path
):
    with settings(spark, {MERGE_EVERY_SETTING: "2"}):
        feed = FolderTopic(spark, f"{tmp_path}/feed", files_per_batch=1)
        for batch_id, seqs in enumerate([[1, 2], [2, 3], [1, 4], [3, 5], [1, 5, 6]]):
            messages_df = make_df(
                spark,
                [make_card_message(make_payment(seq)) for seq in seqs],
                MESSAGE_SCHEMA,
            )
            feed.append(messages_df.coalesce(1), f"a.{batch_id:010d}")
        job = MessageDeduplicator(spark, feed, f"{tmp_path}/output", f"{tmp_path}/job")
        job.catch_up()
    assert len(list_batch_ranges(feed)) == 5 and list_batch_ranges(job.output) == [
        (0, 3),
        (4, 4),
    ]
    assert sorted(row.seq for row in job.read().collect()) == [1, 2, 3, 4, 5, 6]
