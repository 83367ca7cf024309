"""The ledger by accounting month and the search for split deposits, on made-up rows."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from ledgerloom.plans import closing, ledgers
from ledgerloom.plans.model import Model
from ledgerloom.sources.store import TableStore

from .test_ledgers import day, model, txn, version


def landed(row, when, modified=None):
    return row | {"ingested_at": day(when), "modified_date": modified and day(modified)}


def totals(booked):
    return {r.month: (r.bookings, int(r.booked_npr), int(r.adjustment_npr)) for r in closing.month_totals(booked).collect()}


def test_closed_months_stay_and_late_rows_adjust_the_open_one(spark, scratch):
    sale = txn("T1", "2025-01-10", "100")
    rows = [landed(sale, "2025-01-11"), landed(sale, "2025-01-11"), landed(txn("T2", "2025-01-31", "7"), "2025-02-05 23:59"),
            landed(txn("T3", "2025-01-31", "9"), "2025-02-06"), landed(txn("T4", "2025-01-05", "5", account="none"), "2025-01-06"),
            landed(txn("T5", "2025-03-01", "4"), "2025-01-20")]
    later = [landed(sale | {"tran_amount": Decimal(60)}, "2025-03-20", "2025-03-19"), landed(sale, "2025-04-20"),
             landed(txn("T2", "2025-01-31", "7") | {"tran_date": None}, "2025-03-21", "2025-03-21")]
    m = model(spark, [version("B1", "2025-01-01")], rows + later)
    first = model(spark, [version("B1", "2025-01-01")], rows)
    store = TableStore(spark, f"{scratch}/store")
    january = {"2025-01": (2, 107, 0), "2025-02": (1, 9, 9)}
    assert totals(closing.book_landed(store, first)) == january | {"2025-03": (1, 4, 0)}
    assert totals(closing.book_landed(store, first)) == january | {"2025-03": (1, 4, 0)}
    files = store.segments(closing.BOOKINGS)
    assert len(files) == 1  # the repeated run added nothing
    booked = closing.book_landed(store, m)
    assert totals(booked) == january | {"2025-03": (3, 4 - 40 - 7, -47)}
    assert store.segments(closing.BOOKINGS)[:1] == files
    assert totals(closing.bookings(m.bronze.transactions, m.stg_account, m.bronze.rates)) == totals(booked)
    assert sum(r.signed_amount_npr for r in m.fct_transactions.collect()) == sum(r.booked_npr for r in booked.collect())


def test_split_deposits_equal_a_search_of_every_week(spark):
    rng = random.Random(3)
    deposits = [(rng.choice("AB"), date(2025, 1, 1) + timedelta(rng.randrange(150)), rng.randrange(1, 12) * 100_000) for _ in range(90)]
    rows = [txn(f"T{i}", str(on), str(amount), account=account) for i, (account, on, amount) in enumerate(deposits)]
    accounts = [version("B1", "2024-01-01", account=a) | {"customer_id": "C1"} for a in "AB"]
    got = ledgers.split_cash_deposits(model(spark, accounts, rows).fct_transactions).collect()

    small = [(on, amount) for _, on, amount in deposits if amount < 1_000_000]
    group = {i: i for i in range(len(small))}
    weeks = defaultdict(list)
    for start in (date(2024, 12, 20) + timedelta(n) for n in range(180)):
        inside = [i for i, (on, _) in enumerate(small) if start <= on < start + timedelta(7)]
        if sum(small[i][1] for i in inside) >= 1_000_000:
            for old in {group[i] for i in inside}:
                group.update({i: group[inside[0]] for i, g in group.items() if g == old})
            weeks[start] = inside
    expected = defaultdict(list)
    for i in {i for inside in weeks.values() for i in inside}:
        expected[group[i]].append(small[i])
    assert len(expected) > 2
    assert {tuple(r) for r in got} == {("C1", min(g)[0], max(g)[0], len(g), Decimal(sum(a for _, a in g))) for g in expected.values()}
