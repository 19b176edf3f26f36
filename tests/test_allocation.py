"""Tests for FIFO allocation, checked against a reference that queues receipts per account and currency."""

from collections import Counter, defaultdict, deque

import pytest

from tests.support import at, sort_rows, rows, make_transfer
from wireloom.plans.reports import allocate_payments_to_receipts
from wireloom.sources import dataset

NO_SOURCE = (None, None, None)


def reference_fifo_allocation(transfers: list[tuple]) -> list[tuple]:
    entries = Counter()
    queues = defaultdict(deque)
    allocations = []
    for (
        ts,
        *account_fields,
        amount_received,
        receiving_currency,
        amount_paid,
        payment_currency,
        _,
        _,
    ) in transfers:
        sender = tuple(account_fields[:2])
        receiver = tuple(account_fields[2:])
        if (
            ts
            and None not in account_fields
            and "" not in account_fields
            and sender != receiver
        ):
            if payment_currency is not None and (amount_paid or 0) > 0:
                entries[(*sender, payment_currency), ts, False, receiver] += amount_paid
            if receiving_currency is not None and (amount_received or 0) > 0:
                entries[
                    (*receiver, receiving_currency), ts, True, sender
                ] += amount_received
    for (ledger_key, ts, is_receipt, counterparty), amount in sorted(entries.items()):
        queue = queues[ledger_key]
        if is_receipt:
            queue.append(((ts, *counterparty), amount))
        while amount and not is_receipt:
            receipt, remaining = queue.popleft() if queue else (NO_SOURCE, amount)
            allocated = min(remaining, amount)
            allocations.append((*ledger_key, *receipt, ts, *counterparty, allocated))
            queue.extendleft(
                [(receipt, remaining - allocated)] * (remaining > allocated)
            )
            amount -= allocated
    allocations += [
        (*ledger_key, *receipt, *NO_SOURCE, remaining)
        for ledger_key, queue in queues.items()
        for receipt, remaining in queue
    ]
    return sort_rows(allocations)


def test_payments_use_only_earlier_receipts_and_shortfalls_are_not_backfilled(
    spark, data
):
    receipts = [
        make_transfer("p", "A", 0, 30),
        make_transfer("q", "A", 5, 50),
        make_transfer("r", "A", 10, 40),
    ]
    data.add(
        transfers=[
            *receipts,
            make_transfer("A", "x", 10, 100),
            make_transfer("A", "y", 20, 15),
        ]
    )
    allocations_df = allocate_payments_to_receipts(spark, data.path).where(
        "account = 'A'"
    )
    assert rows(
        allocations_df, "payer_account", "payee_account", "paid_ts", "amount"
    ) == [
        (None, "x", at(10), 20),
        ("p", "x", at(10), 30),
        ("q", "x", at(10), 50),
        ("r", None, None, 25),
        ("r", "y", at(20), 15),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.usefixtures("small_keys_are_busy")
def test_allocation_matches_fifo_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows(
        allocate_payments_to_receipts(spark, data_dir)
    ) == reference_fifo_allocation(rows(dataset.transfers(spark, data_dir)))


def test_non_skewed_accounts_are_allocated_in_one_shuffle(spark, awkward_dir, stored):
    allocations_df = allocate_payments_to_receipts(spark, awkward_dir)
    assert [table.plan.count("Exchange ") for table in stored] == [1]
    assert rows(allocations_df) == reference_fifo_allocation(
        rows(dataset.transfers(spark, awkward_dir))
    )


@pytest.mark.usefixtures("small_keys_are_busy")
def test_skewed_account_uses_range_partitioning(spark, data, stored):
    receipts = [
        make_transfer(f"p{n % 7}", "A", n % 90, 10 + n % 4 * 10) for n in range(150)
    ]
    payments = [
        make_transfer("A", f"x{n % 11}", n % 70, 10 + n % 5 * 10) for n in range(150)
    ]
    allocations_df = allocate_payments_to_receipts(
        spark, data.add(transfers=receipts + payments)
    )
    assert any("rangepartitioning" in table.plan for table in stored)
    assert rows(allocations_df) == reference_fifo_allocation(
        rows(dataset.transfers(spark, data.path))
    )
