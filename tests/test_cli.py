"""Test the CLI end to end using local directories."""

import pytest

from cardwarden.cli import main
from tests import made_up
from tests.builders import (
    timestamp_at,
    make_card_message,
    make_history_row,
    make_payment,
    make_verdict_message,
)

LABELS = ("none", "geo_anomaly_flag", "geo_anomaly_flag")
ARCHIVE_PATH = "{data}/card_transactions.parquet"
HISTORY_PATH = "{data}/transaction_history.parquet"
REVIEWS_PATH = "{data}/fraud_reviews.parquet"
FINISH_MODE_ARGS = "--folder {data}/job --mode finish"
CARD_SOURCE_ARGS = "--source {data}/card_messages.parquet " + FINISH_MODE_ARGS
VERDICT_SOURCE_ARGS = "--source {data}/verdict_messages.parquet " + FINISH_MODE_ARGS
OUTPUT_PATH = "{data}/out"


@pytest.fixture
def data(spark, tmp_path):
    tables = {
        "card_transactions": [
            make_payment(1, amount=90.0),
            make_payment(2, 10, amount=450.0),
            make_payment(3, 20, amount=None),
        ],
        "transaction_history": [make_history_row()],
        "card_messages": [
            make_card_message(make_payment(1)),
            make_card_message(make_payment(2, amount=2000.0)),
        ],
        "verdict_messages": [
            make_verdict_message(make_payment(seq), label)
            for seq, label in enumerate(LABELS)
        ],
        "fraud_reviews": [
            {
                "review_id": 1,
                "seq": 2,
                "reviewed_at": timestamp_at(60),
                "is_fraud": True,
            }
        ],
        "anomaly_labels": made_up.generate_tables()["anomaly_labels"],
    }
    return made_up.write_dataset(tmp_path, tables)


def run(command: str) -> None:
    main(command.split())


def test_list_and_query(data, capsys):
    run("list")
    assert "score_snapshot" in capsys.readouterr().out
    run(f"query card_profile --data {data}")
    assert "avg_amount" in capsys.readouterr().out


def test_score_with_threshold_overrides(spark, data):
    input_args = f"--transactions {data}/card_transactions.parquet --history {data}/transaction_history.parquet"
    run(
        f"score {input_args} --output {data}/out --threshold value_multiple=4 --threshold sticky=false"
    )
    assert dict(
        spark.read.parquet(f"{data}/out/verdicts").select("seq", "anomaly").collect()
    ) == {1: "N", 2: "Y"}
    assert [
        row.seq for row in spark.read.parquet(f"{data}/out/quarantine").collect()
    ] == [3]


def test_publish_detect_monitor_and_ingest(spark, data, capsys):
    run(
        f"publish --transactions {data}/card_transactions.parquet --to {data}/in --quarantine {data}/bad --batch-key a"
    )
    output_args = f"--verdicts {data}/verdicts --history {data}/history"
    run(f"detect --source {data}/in {output_args} --folder {data}/d --mode finish")
    run(
        f"monitor --source {data}/verdicts --labels {data}/anomaly_labels.parquet --folder {data}/m --mode catch-up"
    )
    assert "None: 2" in capsys.readouterr().out
    run(
        f"ingest history --source {data}/verdicts --to {data}/copy --folder {data}/i --mode catch-up"
    )
    assert sorted(spark.read.parquet(f"{data}/copy").drop("batch").collect()) == sorted(
        spark.read.parquet(f"{data}/history").drop("batch").collect()
    )


@pytest.mark.parametrize(
    "command, table, n_rows",
    [
        (
            f"validate --transactions {ARCHIVE_PATH} --output {OUTPUT_PATH}",
            "out/status=refused",
            1,
        ),
        (
            f"backfill --transactions {ARCHIVE_PATH} --folder {OUTPUT_PATH} --day 2025-03-08",
            "out/verdicts",
            2,
        ),
        (
            f"inject --transactions {ARCHIVE_PATH} --cards {{data}}/cards.parquet --output {OUTPUT_PATH}",
            "out",
            2,
        ),
        (
            f"reviews --reviews {REVIEWS_PATH} --folder {OUTPUT_PATH} --batch-key a",
            "out/outcomes",
            1,
        ),
        (
            f"split {VERDICT_SOURCE_ARGS} --alerts {OUTPUT_PATH}/alerts --normal {OUTPUT_PATH}/normal",
            "out/alerts",
            2,
        ),
        (f"rates {VERDICT_SOURCE_ARGS}", "job/rates", 8),
        (f"profiles {VERDICT_SOURCE_ARGS}", "job/profiles", 1),
        (f"notify {VERDICT_SOURCE_ARGS} --to {OUTPUT_PATH}", "out", 1),
        (
            f"instant {CARD_SOURCE_ARGS} --history {HISTORY_PATH} --to {OUTPUT_PATH}",
            "out",
            1,
        ),
        (
            f"nightly --transactions {ARCHIVE_PATH} --reviews {REVIEWS_PATH} --folder {OUTPUT_PATH} --day 2025-03-08",
            "out/history",
            2,
        ),
        (
            f"retire --history {HISTORY_PATH} --folder {OUTPUT_PATH} --before 2025-03-08",
            "out/archive",
            1,
        ),
        (f"relay {CARD_SOURCE_ARGS} --group ingest --to {OUTPUT_PATH}", "out", 2),
        (
            f"correct {CARD_SOURCE_ARGS} --verdicts {OUTPUT_PATH} --history {OUTPUT_PATH}2 --add {HISTORY_PATH} --name a --audit {OUTPUT_PATH}3",
            "out3",
            2,
        ),
        (f"deduplicate {CARD_SOURCE_ARGS} --output {OUTPUT_PATH}", "out", 2),
        (f"windows {CARD_SOURCE_ARGS} --output {OUTPUT_PATH}", "out", 1),
        (
            f"sessions --source {ARCHIVE_PATH} {FINISH_MODE_ARGS} --output {OUTPUT_PATH} --window-seconds 5",
            "out",
            2,
        ),
        (
            f"confirm --source {ARCHIVE_PATH} {FINISH_MODE_ARGS} --reviews {REVIEWS_PATH} --output {OUTPUT_PATH}",
            "out",
            1,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_output_table(spark, data, command, table, n_rows):
    run(command.format(data=data))
    assert (
        spark.read.parquet(f"{data}/{table}", recursiveFileLookup=True).count()
        == n_rows
    )


def test_invalid_arguments_raise_errors(data):
    with pytest.raises(FileNotFoundError):
        run(f"compact --history {data}/histroy --output {data}/out")
    with pytest.raises(ValueError, match="JDBC_URL#TABLE_NAME"):
        run(f"compact --history jdbc:derby:memory:cards --output {data}/out")
    with pytest.raises(SystemExit):
        run(f"score --transactions {data} --output {data}/out --threshold speed=3")
