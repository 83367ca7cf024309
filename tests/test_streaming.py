"""The daily feeds give exactly what processing one landing day at a time gives.

The brute-force versions below loop over the landing days in Python over the
normalised rows, applying each day's watermark, staging and merge or append
literally.  The streams must match them whether the whole feed arrives in one
micro-batch or in several, and after a stop and restart.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import silver
from ledgerloom.plans.gold import fct_transactions
from ledgerloom.plans.kpis import kpi_transactions
from ledgerloom.plans.model import Bronze
from ledgerloom.schemas import HISTORY_CHECK_COLUMNS, HISTORY_COLUMNS, STG_ACCOUNT_COLUMNS, STG_TRANSACTION_COLUMNS
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming import daily_feed

from .helpers import rows

FLOOR = dt.datetime(1900, 1, 1)
CREDITS = {"Cash Deposit", "Cheque Deposit", "Fund Transfer - Inward", "Remittance Credit", "Interest Credit",
           "Salary Credit"}
DEBITS = {"Cash Withdrawal", "ATM Withdrawal", "Cheque Withdrawal", "Fund Transfer - Outward",
          "Mobile Banking Transfer", "Standing Instruction Debit", "Utility Bill Payment", "Loan EMI Payment",
          "Service Charge Debit", "POS Purchase"}


def _cmp(a, b, desc):
    if a is None and b is None:
        return 0
    if a is None:
        return 1
    if b is None:
        return -1
    if a == b:
        return 0
    r = -1 if a < b else 1
    return -r if desc else r


def _order(spec):
    def compare(x, y):
        for col, desc in spec:
            r = _cmp(x[col], y[col], desc)
            if r:
                return r
        return 0
    return functools.cmp_to_key(compare)


ACCOUNT_SPEC = [("lchg_time", True), ("ingested_at", True)] + [
    (c, False) for c in ("cust_id", "branch_id", "product_id", "schm_type", "schm_code", "acct_crncy_code",
                         "account_balance", "lien_amt", "acct_cls_flg")]
TXN_SPEC = [("modified_date", True), ("created_date", True), ("ingested_at", True)] + [
    (c, False) for c in ("account_id", "branch_id", "tran_amount", "tran_crncy", "tran_date", "tran_particular",
                         "tran_remarks")]


def brute_force_accounts(norm_rows, products):
    """Final staged accounts and history, one landing day at a time."""
    days = sorted({r["ingested_at"].date() for r in norm_rows})
    state, history, first = {}, {}, True
    for d in days:
        batch = [r for r in norm_rows if r["ingested_at"].date() == d]
        if not first:
            mark = max((s["lchg_time"] for s in state.values() if s["lchg_time"] is not None), default=FLOOR)
            batch = [r for r in batch if r["lchg_time"] is not None and r["lchg_time"] > mark]
        first = False
        by_key = {}
        for r in batch:
            if r["account_id"] is not None:
                by_key.setdefault(r["account_id"], []).append(r)
        for key, group in by_key.items():
            win = sorted(group, key=_order(ACCOUNT_SPEC))[0]
            if win["schm_type"] == "LD" or win["account_balance"] >= 0:
                row = {c: win[c] for c in STG_ACCOUNT_COLUMNS if c in win}
                row["is_closed"] = win["acct_cls_flg"] == "Y"
                row["product_schm_type"] = products.get(win["product_id"])
                row["is_schm_type_consistent"] = (None if win["schm_type"] is None or row["product_schm_type"] is None
                                                  else win["schm_type"] == row["product_schm_type"])
                state[key] = row
        run_ts = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        for key, row in state.items():
            versions = history.setdefault(key, [])
            current = versions[-1] if versions else None
            if current is None or any(current[c] != row[c] for c in HISTORY_CHECK_COLUMNS):
                if current is not None:
                    current["valid_to"] = run_ts
                versions.append({**{c: row[c] for c in HISTORY_COLUMNS}, "valid_from": run_ts, "valid_to": None})
    return state, history


def brute_force_transactions(norm_rows, accounts):
    days = sorted({r["ingested_at"].date() for r in norm_rows})
    state, first = {}, True
    for d in days:
        batch = [r for r in norm_rows if r["ingested_at"].date() == d]
        if not first:
            mark = max((s["created_date"] for s in state.values()), default=FLOOR)
            batch = [r for r in batch if r["created_date"] >= mark - dt.timedelta(days=3)]
        first = False
        by_key = {}
        for r in batch:
            if r["tran_id"] is not None:
                by_key.setdefault(r["tran_id"], []).append(r)
        for key, group in by_key.items():
            win = sorted(group, key=_order(TXN_SPEC))[0]
            ok = (win["tran_date"] is not None and win["tran_amount"] >= 0 and win["account_id"] in accounts)
            if ok and key not in state:
                row = {c: win[c] for c in STG_TRANSACTION_COLUMNS[:10]}
                p = win["tran_particular"]
                row["tran_direction"] = "CREDIT" if p in CREDITS else "DEBIT" if p in DEBITS else "OTHER"
                row["is_modified"] = (None if win["modified_date"] is None or win["created_date"] is None
                                      else win["modified_date"] > win["created_date"])
                state[key] = row
    return state


def _split_feed(spark, source, table, folder, parts):
    """Land ``table`` as ``parts`` files, each holding a range of landing days."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    days = sorted(r[0] for r in df.select(F.to_date("ingested_at")).distinct().collect())
    edges = [days[(len(days) * i) // parts] for i in range(1, parts)]
    paths = []
    for i in range(parts):
        lo = edges[i - 1] if i else None
        hi = edges[i] if i < parts - 1 else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.to_date("ingested_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.to_date("ingested_at") < F.lit(hi))
        path = f"{folder}/part{i}"
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _expected(spark, source):
    bronze = Bronze.read(spark, source)
    products = {r["product_id"]: r["schm_type"] for r in silver.stg_product(bronze.product).collect()}
    acc_rows = [r.asDict() for r in silver.normalized_accounts(bronze.account).collect()]
    txn_rows = [r.asDict() for r in silver.normalized_transactions(bronze.transactions).collect()]
    state, history = brute_force_accounts(acc_rows, products)
    txns = brute_force_transactions(txn_rows, set(state))
    return {"source": source, "accounts": state, "history": history, "transactions": txns}


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return _expected(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def dirty(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables beside the test data")
    return _expected(spark, folder)


def _account_rows(state):
    return rows(tuple(v[c] for c in STG_ACCOUNT_COLUMNS) for v in state.values())


def _history_rows(history):
    return rows(tuple(v[c] for c in (*HISTORY_COLUMNS, "valid_from", "valid_to"))
                for versions in history.values() for v in versions)


def _run_accounts(spark, source, folder, store_root, max_files=None):
    bronze = Bronze.read(spark, source)
    store = TableStore(spark, store_root)
    products = silver.stg_product(bronze.product)
    feed = daily_feed.read_feed(spark, f"{folder}/accounts", "bronze_account", max_files_per_trigger=max_files,
                                recursive=True)
    daily_feed.run_stream(feed, daily_feed.AccountFeed(store, products), f"{store_root}/_streams/accounts")
    return store


def _run_transactions(spark, source, folder, store_root, max_files=None):
    bronze = Bronze.read(spark, source)
    store = TableStore(spark, store_root)
    accounts = store.read(daily_feed.ACCOUNTS)
    feed = daily_feed.read_feed(spark, f"{folder}/transactions", "bronze_hist_transactional",
                                max_files_per_trigger=max_files, recursive=True)
    daily_feed.run_stream(feed, daily_feed.TransactionFeed(store, accounts, bronze.rates),
                          f"{store_root}/_streams/transactions")
    return store


def _run_streams(spark, source, folder, store_root, max_files=None):
    _run_accounts(spark, source, folder, store_root, max_files)
    return _run_transactions(spark, source, folder, store_root, max_files)


def _assert_accounts(store, small):
    got = rows(store.read(daily_feed.ACCOUNTS).select(*STG_ACCOUNT_COLUMNS).collect())
    assert got == _account_rows(small["accounts"])
    hist = rows(store.read(daily_feed.HISTORY).select(*HISTORY_COLUMNS, "valid_from", "valid_to").collect())
    assert hist == _history_rows(small["history"])


def _assert_matches(store, small):
    _assert_accounts(store, small)
    txns = rows(store.read(daily_feed.TRANSACTIONS).select(*STG_TRANSACTION_COLUMNS).collect())
    assert txns == rows(tuple(v[c] for c in STG_TRANSACTION_COLUMNS) for v in small["transactions"].values())
    # Monthly totals kept up batch by batch equal the KPIs of the final tables.
    rates = Bronze.read(store.spark, small["source"]).rates
    fct = fct_transactions(store.read(daily_feed.TRANSACTIONS), store.read(daily_feed.ACCOUNTS), rates)
    assert rows(daily_feed.monthly_kpis(store.read(daily_feed.MONTHLY)).collect()) == rows(
        kpi_transactions(fct).collect())


def test_whole_feed_in_one_batch(spark, small, scratch):
    folder = f"{scratch}/landing"
    for table, sub in (("bronze_account", "accounts"), ("bronze_hist_transactional", "transactions")):
        spark.read.parquet(f"{small['source']}/{table}.parquet").write.parquet(f"{folder}/{sub}/all")
    store = _run_streams(spark, small["source"], folder, f"{scratch}/store")
    _assert_matches(store, small)


def test_feed_in_several_batches_and_restart(spark, small, scratch):
    folder = f"{scratch}/landing"
    store_root = f"{scratch}/store"
    parts = {"accounts": _split_feed(spark, small["source"], "bronze_account", f"{scratch}/acc_parts", 4),
             "transactions": _split_feed(spark, small["source"], "bronze_hist_transactional",
                                         f"{scratch}/txn_parts", 4)}

    def land(sub, i):
        spark.read.parquet(parts[sub][i]).coalesce(1).write.parquet(f"{folder}/{sub}/day{i}")

    # Each feed: half of it lands and is processed, the stream stops, the rest lands
    # and the stream restarts from its checkpoint.  Accounts finish first, since
    # transactions are checked against the final accounts.
    for sub, run in (("accounts", _run_accounts), ("transactions", _run_transactions)):
        land(sub, 0)
        land(sub, 1)
        run(spark, small["source"], folder, store_root, max_files=1)
        land(sub, 2)
        land(sub, 3)
        run(spark, small["source"], folder, store_root, max_files=1)
    store = TableStore(spark, store_root)
    _assert_matches(store, small)
    # a replay with nothing new changes nothing
    store = _run_streams(spark, small["source"], folder, store_root, max_files=1)
    _assert_matches(store, small)


def test_dirty_feed_in_one_batch(spark, dirty, scratch):
    folder = f"{scratch}/landing"
    for table, sub in (("bronze_account", "accounts"), ("bronze_hist_transactional", "transactions")):
        spark.read.parquet(f"{dirty['source']}/{table}.parquet").write.parquet(f"{folder}/{sub}/all")
    store = _run_streams(spark, dirty["source"], folder, f"{scratch}/store")
    _assert_matches(store, dirty)


def test_history_laws(spark, small):
    for versions in small["history"].values():
        assert sum(v["valid_to"] is None for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]


def test_registered_stream_jobs_read_the_bronze_folder(spark, small):
    source = small["source"]
    assert rows(jobs.daily_stream_accounts(spark, source).select(*STG_ACCOUNT_COLUMNS).collect()) == \
        _account_rows(small["accounts"])
    assert rows(jobs.daily_snapshot_history(spark, source).select(*HISTORY_COLUMNS, "valid_from", "valid_to")
                .collect()) == _history_rows(small["history"])
    txns = jobs.daily_stream_transactions(spark, source).select(*STG_TRANSACTION_COLUMNS).collect()
    assert rows(txns) == rows(tuple(v[c] for c in STG_TRANSACTION_COLUMNS) for v in small["transactions"].values())
    assert {r.kpi_code for r in jobs.stream_txn_kpis(spark, source).collect()} == {
        "TXN_COUNT", "TXN_VALUE", "NET_CASH_FLOW"}


def test_stream_jobs_read_feeds_stored_as_folders(spark, data_dir, scratch):
    """A table is a single file or, once it is large, a folder of files; the rows are the same."""
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name.startswith(("bronze_", "fx_")):
            table = spark.read.parquet(f"{source}/{name}")
            (table.repartition(4) if name.startswith(("bronze_account", "bronze_hist")) else table).write.parquet(f"{scratch}/in/{name}")
    one, many = (jobs.daily_stream_transactions(spark, s).collect() for s in (source, f"{scratch}/in"))
    assert len(one) > 0 and sorted(map(str, one)) == sorted(map(str, many))


# A landing day of each feed that arrives in two parts, and the time between them.
SPLIT = {"bronze_account": ("2023-12-10", "08:00"), "bronze_hist_transactional": ("2025-08-13", "12:00")}


def _land(spark, source, folder, table):
    """Land ``table`` in three files: up to the middle of a day, the rest of that day, all later days."""
    day, noon = SPLIT[table]
    feed, landed = spark.read.parquet(f"{source}/{table}.parquet"), F.col("ingested_at")
    of_day = F.to_date(landed) == day
    assert not feed.where(of_day & (landed < f"{day} {noon}")).isEmpty() and not feed.where(of_day & (landed >= f"{day} {noon}")).isEmpty()
    parts = landed < f"{day} {noon}", of_day & (landed >= f"{day} {noon}"), F.to_date(landed) > day
    for i, part in enumerate(parts):
        feed.where(part).coalesce(1).write.parquet(f"{folder}/part{i}")
        yield i


def test_landing_day_in_parts_equals_the_whole_day(spark, small, scratch):
    folder, root = f"{scratch}/landing", f"{scratch}/store"
    for _ in _land(spark, small["source"], f"{folder}/accounts", "bronze_account"):
        _run_accounts(spark, small["source"], folder, root)
    for _ in _land(spark, small["source"], f"{folder}/transactions", "bronze_hist_transactional"):
        _run_transactions(spark, small["source"], folder, root)  # checked against the final accounts
    _assert_matches(TableStore(spark, root), small)


def test_new_checkpoint_folder_loses_no_rows(spark, small, scratch):
    folder, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    products = silver.stg_product(Bronze.read(spark, small["source"]).product)
    for part in _land(spark, small["source"], folder, "bronze_account"):
        feed = daily_feed.read_feed(spark, folder, "bronze_account", max_files_per_trigger=1, recursive=True)
        daily_feed.run_stream(feed, daily_feed.AccountFeed(store, products), f"{scratch}/checkpoint{part}")
    _assert_accounts(store, small)


def test_failed_batch_is_applied_from_where_the_last_one_ended(spark, small, scratch):
    bronze, store = Bronze.read(spark, small["source"]), TableStore(spark, f"{scratch}/store")
    store.replace(silver.stg_account(bronze.account, silver.stg_product(bronze.product)), daily_feed.ACCOUNTS)
    accounts = store.read(daily_feed.ACCOUNTS)
    once, twice = (daily_feed.TransactionFeed(TableStore(spark, f"{scratch}/{name}"), accounts, bronze.rates) for name in ("once", "twice"))
    days = [bronze.transactions.where(p) for p in ("ingested_at < '2025-06-10'", "ingested_at >= '2025-06-10'")]
    for number, rows_of_batch in enumerate(days):
        once(rows_of_batch, number)
        if number:  # everything is written but the log entry
            keep, twice.store.replace = twice.store.replace, _failing_at("work/log", twice.store.replace)
            with pytest.raises(OSError):
                twice(rows_of_batch, number)
            twice.store.replace = keep
        twice(rows_of_batch, number)
        twice(rows_of_batch, number)
    for table in (daily_feed.TRANSACTIONS, daily_feed.MONTHLY):
        assert rows(once.store.read(table).collect()) == rows(twice.store.read(table).collect())


def _failing_at(prefix, replace):
    def write(df, table, tag=None):
        if table.startswith(prefix):
            raise OSError("no space left")
        return replace(df, table, tag)
    return write


def test_rows_of_a_closed_landing_day_are_refused(spark, small, scratch):
    bronze = Bronze.read(spark, small["source"])
    feed = daily_feed.AccountFeed(TableStore(spark, f"{scratch}/wh"), silver.stg_product(bronze.product))
    feed(bronze.account, 0)
    with pytest.raises(ValueError, match="landing day"):
        feed(bronze.account.where("ingested_at < '2025-01-01'"), 1)
