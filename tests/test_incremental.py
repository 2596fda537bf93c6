"""Tests that merges are order-independent, idempotent and safe to retry after a partial failure."""

from contextlib import contextmanager
from datetime import timedelta

import pytest
from payweir.incremental.profiles import AccountProfileStore
from payweir.incremental.statuses import PaymentStatusStore
from payweir.plans import sql
from tests.made_up import NOON, make_df, make_payment, make_txn, write_tables

LATER = NOON + timedelta(hours=1)


@contextmanager
def stopping_at(table, method):
    """Simulate a job failure just before ``method`` writes to ``table``."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, method, raise_interrupted)
        yield


def test_status_merges(spark, tmp_path):
    def make_updates(*rows):
        fields = ("update_id", "payment_id", "changed_at", "pay_status")
        return make_df(
            spark, "status_updates", [dict(zip(fields, row)) for row in rows]
        )

    def collect_statuses():
        return sorted(
            store.read()
            .select("payment_id", "current_status", "update_count")
            .collect()
        )

    store = PaymentStatusStore(spark, str(tmp_path))
    feed_df = make_df(
        spark, "payment_feed", [make_payment(1, pay_status="PENDING"), make_payment(2)]
    )
    latest_updates_df = make_updates(
        (11, 1, LATER, "REVERSED"), (10, 1, LATER, "FAILED"), (12, 99, NOON, "FAILED")
    )
    store.add_payments(feed_df)
    with stopping_at(store.payments, "upsert"):
        store.merge(latest_updates_df)
    assert collect_statuses() == [(1, "PENDING", 0), (2, None, 0)]

    store.merge(latest_updates_df)
    older_updates_df = make_updates(
        (20, 1, NOON, "SUCCESS"), (10, 1, LATER, "FAILED"), (21, 2, None, "FAILED")
    )
    store.merge(older_updates_df)
    store.add_payments(feed_df)
    assert collect_statuses() == [(1, "REVERSED", 3), (2, None, 0)]
    unapplied_df = store.set_aside().select("update_id", "outcome")
    assert sorted(unapplied_df.collect()) == [(12, "unmatched"), (21, "unusable")]


def test_profile_merges(spark, tmp_path):
    first_df = make_df(
        spark, "ledger", [make_txn(1, 10.0), make_txn(2, 5.0, nameorig=None)]
    )
    second_df = make_df(
        spark, "ledger", [make_txn(3, 20.0), make_txn(4, 30.0, namedest="A")]
    )
    store = AccountProfileStore(spark, str(tmp_path))
    with stopping_at(store.merged, "append"):
        store.merge("first", first_df)
    assert store.read().isEmpty()

    for batch_name, batch_df in [
        ("second", second_df),
        ("first", first_df),
        ("second", second_df),
    ]:
        store.merge(batch_name, batch_df)
    assert sorted(store.read().collect()) == [
        ("A", 3, 60.0, 20.0, 10.0, 30.0, 1, 30.0, 1),
        ("B", 0, 0.0, None, None, None, 3, 35.0, 1),
    ]
