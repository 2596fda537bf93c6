"""Small synthetic input tables. All accounts, devices, notes and malformed lines are test data."""

import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from payweir.operators.evaluation import MODEL_PREFERENCE
from payweir.sources.schemas import TABLE_SCHEMAS, to_ddl
from payweir.sources.tables import create_local_dataframe

NAN = float("nan")
NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
TEN_SECONDS = timedelta(seconds=10)
HOT_ACCOUNT = "C-hot"
EDGE_CASE_NAMES = [
    None,
    "",
    " C1",
    "c1",
    "C1 ",
    'say "hi", ok',
    "two\nlines",
    "é",
    "é",
    "ｚ",
    "😀",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Missing fields are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def delete_last_commits(output_dir: Path | str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the last write."""
    for commits_dir in Path(output_dir).glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_df(spark, table_name: str, rows: list[dict]):
    columns = TABLE_SCHEMAS[table_name]
    return create_local_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def _make_valid_transfer(amount: float | None) -> dict:
    transfer_amount = amount or 0.0
    return {
        "txn_type": "TRANSFER",
        "amount": amount,
        "nameorig": "A",
        "oldbalanceorg": 2 * transfer_amount + 1,
        "newbalanceorig": transfer_amount + 1,
        "namedest": "B",
        "oldbalancedest": 500.0,
        "newbalancedest": 500.0 + transfer_amount,
        "isfraud": 0,
    }


def make_txn(txn_id: int, amount: float | None = 150.0, **overrides) -> dict:
    """Build a ledger row that triggers no rules unless ``overrides`` cause it to."""
    return {
        "txn_id": txn_id,
        "step": 12,
        "isflaggedfraud": 0,
        **_make_valid_transfer(amount),
        **overrides,
    }


def make_payment(
    payment_id: int, seconds: float = 0, amount: float | None = 150.0, **overrides
) -> dict:
    """Build a payment feed message with an event time ``seconds`` after ``NOON``."""
    ts = NOON + timedelta(seconds=seconds)
    envelope = {"payment_id": payment_id, "ts": ts, "received_at": ts}
    return {**envelope, **_make_valid_transfer(amount), **overrides}


def make_probe(probe_id: int, seconds: float = 0, **overrides) -> dict:
    ts = NOON + timedelta(seconds=seconds)
    return {
        "probe_id": probe_id,
        "ts": ts,
        "kind": "bank",
        "bank_id": 1,
        "ok": True,
        **overrides,
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows once and one row many times, then shuffle the result."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_account(rng: random.Random) -> str | None:
    return rng.choice(
        [HOT_ACCOUNT, rng.choice(EDGE_CASE_NAMES), f"C{rng.randrange(60)}"]
    )


def _random_txn_fields(rng: random.Random, missing_values: list) -> dict:
    edge_amount = rng.choice(
        [
            0.0,
            -5.0,
            0.01,
            99.5,
            100.0,
            900.0,
            1000.0,
            2e5,
            5e5,
            1e6,
            1e7,
            *missing_values,
        ]
    )
    small_amount = rng.choice([89.99, 90.0, 100.0, 100.01])
    amount = rng.choice(
        [edge_amount, small_amount, 1000.0, round(rng.lognormvariate(10, 2.5), 2)]
    )
    transfer_amount = amount if amount and amount > 0 else 1.0
    orig_balance = rng.choice(
        [
            0.0,
            transfer_amount,
            round(transfer_amount * 3, 2),
            1000.0,
            -20.0,
            *missing_values,
        ]
    )
    dest_balance = rng.choice([0.0, 0.0, 5_000_000.1, 75.25, -3.0, *missing_values])
    credited_balance = round(
        (dest_balance or 0) + transfer_amount + rng.choice([0, 0, 0.1, 0.11, 100]), 2
    )
    return {
        "txn_type": rng.choice(
            ["TRANSFER"] * 6 + ["CASH_OUT"] * 3 + ["PAYMENT", "transfer", None]
        ),
        "amount": amount,
        "nameorig": _random_account(rng),
        "oldbalanceorg": orig_balance,
        "newbalanceorig": rng.choice(
            [
                0.0,
                *[round((orig_balance or 0) - transfer_amount, 2)] * 3,
                *missing_values,
            ]
        ),
        "namedest": _random_account(rng),
        "oldbalancedest": dest_balance,
        "newbalancedest": rng.choice(
            [dest_balance, dest_balance, credited_balance, credited_balance, 0.0, None]
        ),
        "isfraud": int(
            rng.random() < (0.6 if orig_balance == transfer_amount else 0.1)
        ),
    }


def _generate_ledger(rng: random.Random) -> list[dict]:
    steps = [None, -1, 0, 5, 6, 23, 24, 119, 120, 167, 168, 168, 168, 168, 200, 200]
    rows = [
        {
            "step": rng.choice(steps),
            "isflaggedfraud": 0,
            **_random_txn_fields(rng, [None, NAN]),
        }
        for _ in range(500)
    ]
    rows = _add_duplicates(rng, rows)
    ids = [rng.choice([-(2**63) + i, i, 2**63 - 1 - i]) for i in range(len(rows))]
    return [{"txn_id": txn_id, **row} for txn_id, row in zip(ids, rows)]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near dawn, midnight or month end in 2024 or 2025, often on the minute."""
    starts = [
        "2024-02-29T22:40",
        "2024-03-30T05:40",
        "2025-02-28T23:40",
        "2025-03-01T23:40",
    ]
    start = datetime.fromisoformat(rng.choice(starts)).replace(tzinfo=timezone.utc)
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 30_500_000]))
    return start + timedelta(minutes=5 * rng.randrange(16)) + jitter


def _generate_feed(rng: random.Random) -> list[dict]:
    burst_ts = datetime(2025, 3, 1, 23, 59, 59, tzinfo=timezone.utc)
    timestamps = [
        *(_random_timestamp(rng) for _ in range(350)),
        *[burst_ts] * 150,
        *[None] * 15,
    ]
    return [
        {
            "payment_id": payment_id,
            "ts": ts,
            "received_at": (ts or NOON)
            + timedelta(seconds=rng.choice([-1, 2, 600, 601, 9e5])),
            **_random_txn_fields(rng, [None]),
            "category": rng.choice(
                ["P2P", "P2P", "Retail", "Govt", "p2p", " Utility", "", None]
            ),
            "bank_id": rng.choice([1, 2, 3, 77, None]),
            "pay_status": rng.choice(
                ["SUCCESS", "SUCCESS", "FAILED", "PENDING", "success", None]
            ),
            "device_info": rng.choice(
                ["Phone", " PHONE ", "\tphone", "Tablet", "  ", "", None]
            ),
            "place": rng.choice(["Évry", "éVRY ", "Evry", "नगर", "", None]),
        }
        for payment_id, ts in enumerate(timestamps)
    ]


def _generate_model_calls(rng: random.Random, feed: list[dict]) -> list[dict]:
    def make_call(payment_id: int, model_name: str, **response) -> dict:
        return {
            "payment_id": payment_id,
            "model_name": model_name,
            "called_at": _random_timestamp(rng),
            **response,
        }

    calls = []
    for message in [*feed, {"payment_id": -1, "isfraud": 0}]:
        payment_id = message["payment_id"]
        for model_name in rng.sample([*MODEL_PREFERENCE, "Forest"], 4):
            correlated_score = (rng.random() + message["isfraud"] * rng.random()) / 2
            score = rng.choice(
                [
                    None,
                    0.0,
                    0.25,
                    0.5,
                    0.75,
                    1.0,
                    correlated_score,
                    correlated_score,
                    correlated_score,
                ]
            )
            calls.append(make_call(payment_id, model_name, fraud_prob=score))
        if rng.random() < 0.9:
            score = rng.choice([None, 0.0, -0.75, 0.75, rng.uniform(-0.5, 0.5)])
            calls.append(make_call(payment_id, "isolation", decision=score))
        calls.append(
            make_call(payment_id, f"one_class_{message['isfraud']}", fraud_prob=0.25)
        )
    return calls


def _generate_probes(rng: random.Random) -> list[dict]:
    return [
        {
            "probe_id": probe_id,
            "ts": rng.choice(
                [None, _random_timestamp(rng), NOON + rng.randrange(40) * TEN_SECONDS]
            ),
            "kind": rng.choice(["bank", "bank", "service", "node", "BANK"]),
            "component": rng.choice(["api", "API", "", None]),
            "bank_id": rng.choice([1, 1, 2, 3, 77, None]),
            "latency_ms": rng.choice(
                [None, 5.0, 30.0, 40.0, 80.0, 150.0, 150.25, 900.0]
            ),
            "ok": rng.choice([True, True, True, False, None]),
            "timed_out": rng.choice([True, False, None]),
        }
        for probe_id in range(600)
    ]


def _generate_status_updates(rng: random.Random) -> list[dict]:
    return [
        {
            "update_id": update_id,
            "payment_id": rng.choice([400, rng.randrange(-5, 40), rng.randrange(500)]),
            "changed_at": rng.choice([None, NOON, NOON, _random_timestamp(rng)]),
            "pay_status": rng.choice(
                ["SUCCESS", "FAILED", "REVERSED", "reversed", "", None]
            ),
        }
        for update_id in range(150)
    ]


def _generate_verdicts(rng: random.Random, ledger: list[dict]) -> list[dict]:
    txn_ids = [row["txn_id"] for row in rng.sample(ledger, 60)] + [123_456_789]
    return [
        {
            "verdict_id": verdict_id,
            "txn_id": rng.choice(txn_ids),
            "decided_at": rng.choice([None, NOON, _random_timestamp(rng)]),
            "verdict": rng.choice(
                ["FRAUD", "FRAUD", "LEGIT", "LEGIT", "UNSURE", "fraud", None]
            ),
        }
        for verdict_id in range(-75, 75)
    ]


def _generate_candidate_rules(rng: random.Random) -> list[dict]:
    features = [
        "is_off_hours",
        "dest_balance_error",
        "amount_z_score",
        "week_number",
        "amount",
    ]
    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["wide", "it's narrow", ""]),
            "feature": rng.choice(
                [*features, "orig_tx_count", "Is_Off_Hours", "1); DROP", None]
            ),
            "comparison": rng.choice(["gt", "gt", "lt", "abs_gt", "near", None]),
            "threshold": rng.choice([0.25, 0.25, 1.5, 100.0, -0.3, None]),
            "points": rng.choice([30, 15, 10, 5, -10]),
        }
        for rule_id in range(30)
    ]
