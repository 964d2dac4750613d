"""Schemas (column names and SQL types) for the messages and tables shared between jobs."""

Schema = dict[str, str]

# Broker metadata: arrival sequence number (unique within a feed) and arrival timestamp.
ARRIVAL_SCHEMA: Schema = {"seq": "bigint", "arrived_at": "timestamp"}
MESSAGE_SCHEMA: Schema = {**ARRIVAL_SCHEMA, "payload": "string"}
REJECTED_MESSAGE_SCHEMA: Schema = {
    **MESSAGE_SCHEMA,
    "reason": "string",
    "field": "string",
}

# A payment event. Locations are latitude and longitude; event time is set by the terminal, in epoch milliseconds.
EVENT_SCHEMA: Schema = {
    "card_id": "bigint",
    "user_id": "bigint",
    "location_1": "double",
    "location_2": "double",
    "amount": "double",
    "card_limit": "int",
    "transaction_time": "double",
}
TRANSACTION_SCHEMA: Schema = {**ARRIVAL_SCHEMA, **EVENT_SCHEMA}
REJECTED_TRANSACTION_SCHEMA: Schema = {
    **TRANSACTION_SCHEMA,
    "field": "string",
    "reason": "string",
}

# Decimal precision and scale used to store the event's double columns in the history table.
STORED_DECIMALS = {
    "location_1": (10, 6),
    "location_2": (10, 6),
    "amount": (15, 2),
    "transaction_time": (17, 4),
}
HISTORY_SCHEMA: Schema = {
    **EVENT_SCHEMA,
    **{
        name: f"decimal({precision},{scale})"
        for name, (precision, scale) in STORED_DECIMALS.items()
    },
    "anomaly_flag": "string",
}

# Baseline statistics for a card; 0 means "unknown".
PROFILE_SCHEMA: Schema = dict.fromkeys(
    ("avg_amount", "avg_loc1", "avg_loc2", "avg_time", "last_limit"), "double"
)

# All evidence fields a verdict can include; each label populates only a subset.
EVIDENCE_SCHEMA: Schema = {
    "avg_amount": "double",
    "last_limit": "double",
    "avg_time": "double",
    "avg_diffs": "double",
    "no_trx": "bigint",
    "amounts_window": "array<double>",
    "count": "bigint",
    "max_diff": "double",
    "avg_loc1": "double",
    "avg_loc2": "double",
}
VERDICT_SCHEMA: Schema = {
    **ARRIVAL_SCHEMA,
    "anomaly_name": "string",
    "anomaly": "string",
    **EVENT_SCHEMA,
    **EVIDENCE_SCHEMA,
}

INGESTED_TRANSACTION_SCHEMA: Schema = {
    "card_id": "string",
    "user_id": "string",
    "location_1": "decimal(10,6)",
    "location_2": "decimal(10,6)",
    "amount": "int",
    "card_limit": "int",
    "transaction_time": "timestamp",
}
PROCESSED_EVENT_SCHEMA: Schema = {"test_data": "int", "event_timestamp": "timestamp"}

# VARCHAR lengths for string columns in database tables.
MAX_STRING_LENGTHS = {"card_id": 50, "user_id": 50, "anomaly_flag": 1}

REVIEW_SCHEMA: Schema = {
    "review_id": "bigint",
    "seq": "bigint",
    "reviewed_at": "timestamp",
    "is_fraud": "boolean",
    "fraud_kind": "string",
}
CARD_SCHEMA: Schema = {
    "card_id": "bigint",
    "user_id": "bigint",
    "base_amount": "int",
    "card_limit": "int",
}
CARD_HOLDER_SCHEMA: Schema = {
    "user_id": "bigint",
    "base_location_1": "double",
    "base_location_2": "double",
}
LABEL_SCHEMA: Schema = {
    "anomaly_name": "string",
    "display_name": "string",
    "colour": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def cast_exprs(schema: Schema) -> list[str]:
    """Return SQL expressions that select the schema's columns and cast them to their declared types."""
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
