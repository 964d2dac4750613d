"""Builders for small test inputs. All cards, payments and messages are synthetic."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cardwarden.schemas import (
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
    TRANSACTION_SCHEMA,
    Schema,
    to_ddl,
)
from tests.model import to_history_row

START = datetime(2025, 3, 8, tzinfo=UTC)
START_MS = START.timestamp() * 1000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(17,4)": pa.decimal128(17, 4),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_payment(seq: int, seconds: float = 0, **changes) -> dict:
    """Build a normal payment that arrives without delay, ``seconds`` after ``START``."""
    defaults = {
        "card_id": 1,
        "user_id": 1,
        "location_1": 50.0,
        "location_2": 20.0,
        "amount": 100.0,
        "card_limit": 1500,
    }
    return {
        "seq": seq,
        "arrived_at": timestamp_at(seconds),
        **defaults,
        "transaction_time": START_MS + seconds * 1000,
        **changes,
    }


def make_history_row(seconds: float = -1000, flag: str | None = "N", **changes) -> dict:
    return to_history_row(make_payment(0, seconds, **changes), flag)


def extract_event(row: dict) -> dict:
    return {field: row[field] for field in EVENT_SCHEMA}


def make_card_message(row: dict) -> dict:
    return {
        "seq": row["seq"],
        "arrived_at": row["arrived_at"],
        "payload": json.dumps(extract_event(row)),
    }


def make_verdict_message(
    row: dict, label: str = "none", flag: str | None = None, **evidence
) -> dict:
    flag = flag or ("N" if label == "none" else "Y")
    verdict = {
        "anomaly_name": label,
        "anomaly": flag,
        "event": extract_event(row),
        **evidence,
    }
    return {
        "seq": row["seq"],
        "arrived_at": row["arrived_at"],
        "payload": json.dumps(verdict),
    }


def make_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(spark, rows: list[dict], schema: Schema = TRANSACTION_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_reviews_df(spark, *reviews: tuple[int, float, bool | None]):
    """Build a reviews DataFrame from ``(seq, seconds after START, is_fraud)`` tuples."""
    rows = [
        {
            "review_id": review_id,
            "seq": seq,
            "reviewed_at": timestamp_at(seconds),
            "is_fraud": is_fraud,
        }
        for review_id, (seq, seconds, is_fraud) in enumerate(reviews)
    ]
    return make_df(spark, rows, REVIEW_SCHEMA)


def publish_shuffled(df, topic, n_files: int = 3, key: str = "seq") -> None:
    """Publish rows hash-partitioned by ``key``, so that each file spans the full time range."""
    for i in range(n_files):
        topic.append(
            df.filter(f"pmod(hash({key}), {n_files}) = {i}").coalesce(1), f"file-{i}"
        )


def make_messages_df(spark, payloads):
    rows = [
        {"seq": seq, "arrived_at": timestamp_at(seq), "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
