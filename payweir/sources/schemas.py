"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

_MOVEMENT_FIELDS = {
    "txn_type": "string",
    "amount": "double",
    "nameorig": "string",
    "oldbalanceorg": "double",
    "newbalanceorig": "double",
    "namedest": "string",
    "oldbalancedest": "double",
    "newbalancedest": "double",
}

# The eleven fields of a payment file, in file order. The ledger adds a txn_id when it loads them.
PAYMENT_FIELDS = {
    "step": "int",
    **_MOVEMENT_FIELDS,
    "isfraud": "int",
    "isflaggedfraud": "int",
}
MONEY_COLUMNS = tuple(
    name for name, dtype in PAYMENT_FIELDS.items() if dtype == "double"
)
TEXT_COLUMNS = tuple(
    name for name, dtype in PAYMENT_FIELDS.items() if dtype == "string"
)
MOVEMENT_COLUMNS = tuple(_MOVEMENT_FIELDS)

TABLE_SCHEMAS: dict[str, Schema] = {
    "ledger": {"txn_id": "bigint", **PAYMENT_FIELDS},
    "ledger_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "case_verdicts": {
        "verdict_id": "bigint",
        "txn_id": "bigint",
        "decided_at": "timestamp",
        "verdict": "string",
        "analyst_note": "string",
    },
    "payment_feed": {
        "payment_id": "bigint",
        "ts": "timestamp",
        "received_at": "timestamp",
        **_MOVEMENT_FIELDS,
        "category": "string",
        "bank_id": "bigint",
        "pay_status": "string",
        "device_info": "string",
        "place": "string",
        "isfraud": "int",
    },
    "status_updates": {
        "update_id": "bigint",
        "payment_id": "bigint",
        "changed_at": "timestamp",
        "pay_status": "string",
    },
    "model_calls": {
        "payment_id": "bigint",
        "model_name": "string",
        "called_at": "timestamp",
        "fraud_prob": "double",
        "decision": "double",
    },
    "probes": {
        "probe_id": "bigint",
        "ts": "timestamp",
        "kind": "string",
        "component": "string",
        "bank_id": "bigint",
        "latency_ms": "double",
        "ok": "boolean",
        "timed_out": "boolean",
    },
    "banks": {"bank_id": "bigint", "bank_name": "string"},
    "candidate_rules": {
        "rule_id": "bigint",
        "rule_set": "string",
        "feature": "string",
        "comparison": "string",
        "threshold": "double",
        "points": "int",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, schema: Schema) -> None:
    """Validate ``df``, raising a ``SchemaError`` that lists every missing or mistyped column."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
