"""What staging, checks and streams move between tasks and store; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans import silver, warehouse
from ledgerloom.plans.checks import missing_transactions
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming import daily_feed

from .helpers import bronze

NOON = dt.datetime(2025, 3, 1, 12)


def transaction(tran_id, account_id, **more):
    return {"tran_id": tran_id, "account_id": account_id, "tran_amount": Decimal("5"), "tran_date": NOON.date(),
            "created_date": NOON, "modified_date": NOON, "ingested_at": NOON} | more


def raw(spark):
    """Transactions of a known, an unknown and a missing account."""
    return bronze(spark, account=[{"account_id": "A1", "customer_id": "C1", "lchg_time": NOON, "ingested_at": NOON}],
                  transactions=[transaction("T1", "A1"), transaction("T2", "A2"), transaction("T3", None)])


def accounts_of(b):
    return silver.stg_account(b.account, silver.stg_product(b.product))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_transactions_are_staged_without_moving_them_to_their_accounts(spark):
    b = raw(spark)
    staged = silver.stg_transactions(b.transactions, accounts_of(b))
    assert "hashpartitioning(account_id" not in plan(staged)
    assert [r.tran_id for r in staged.collect()] == ["T1"]


def test_missing_transactions_are_ranked_without_their_texts(spark):
    b = raw(spark)
    staged = silver.stg_transactions(b.transactions, accounts_of(b))
    late = missing_transactions(b.transactions, accounts_of(b), staged.where("tran_id <> 'T1'"))
    assert "lower(tran_remarks" not in plan(late) and "trim(tran_remarks" not in plan(late)
    assert [r.tran_id for r in late.collect()] == ["T1"]
    assert missing_transactions(b.transactions, accounts_of(b), staged).isEmpty()


def test_a_later_version_that_cannot_be_staged_is_not_missing(spark):
    b = raw(spark)
    later = NOON + dt.timedelta(hours=1)
    edits = bronze(spark, transactions=[transaction("T1", "A2", modified_date=later)]).transactions
    both = b.transactions.unionByName(edits)
    staged = silver.stg_transactions(both, accounts_of(b))
    assert staged.isEmpty() and missing_transactions(both, accounts_of(b), staged).isEmpty()


def test_digests_tell_apart_what_differs(spark):
    rows = [(None, "a", NOON), ("a", None, NOON), ("null", "a", NOON), ("", "a", NOON), ('","', "a", NOON),
            (None, "a", NOON + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows * 2, "x string, y string, z timestamp_ntz")
    found = df.select(warehouse._digest(df.columns).alias("d")).distinct()
    assert [r.n for r in found.select(F.octet_length("d").alias("n")).collect()] == [16] * len(rows)


def test_first_streamed_transactions_are_stored_once(spark, scratch):
    b, store = raw(spark), TableStore(spark, scratch)
    feed = daily_feed.TransactionFeed(store, accounts_of(b), b.rates)
    feed.apply(b.transactions, {t: daily_feed.NOWHERE for t in feed.tables})
    assert store.segments(daily_feed.TRANSACTIONS) == store.segments("work/transaction_appends")
    assert [r.tran_id for r in store.read(daily_feed.TRANSACTIONS).collect()] == ["T1"]


def test_later_rounds_take_only_transactions_that_can_still_change(spark, scratch, monkeypatch):
    def landed(tran_id, account_id, day, created):
        return transaction(tran_id, account_id, ingested_at=NOON.replace(day=day), created_date=NOON.replace(day=created))

    # T2 is never staged, so its late date must not keep out T3, which a first guess does.
    rows = [landed("T1", "A1", 1, 1), landed("T2", "A2", 2, 20), landed("T3", "A1", 3, 3), landed("T4", "A1", 3, 21)]
    b, store = bronze(spark, account=[{"account_id": "A1", "customer_id": "C1", "lchg_time": NOON, "ingested_at": NOON}],
                      transactions=rows), TableStore(spark, scratch)
    taken, appended = [], daily_feed._appended
    monkeypatch.setattr(daily_feed, "_appended", lambda some, *more: taken.append(some.count()) or appended(some, *more))
    feed = daily_feed.TransactionFeed(store, accounts_of(b), b.rates)
    feed.apply(b.transactions, {t: daily_feed.NOWHERE for t in feed.tables})
    assert sorted(r.tran_id for r in store.read(daily_feed.TRANSACTIONS).collect()) == ["T1", "T3", "T4"]
    assert taken == [4, 1]


def test_shared_rows_can_be_appended_to(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(3), "work/new")
    store.share("work/new", "silver/t", "first")
    store.append(spark.range(3, 5), "silver/t")
    assert store.has_tag("silver/t", "first") and store.read("silver/t").count() == 5
    assert store.read("work/new").count() == 3
