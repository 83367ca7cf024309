"""Statements, settlements and month-end balances on hand-worked rows, and the split of a busy account.

All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.timeline import as_of, running_totals
from ledgerloom.plans import ledgers
from ledgerloom.plans.model import Model

from .helpers import bronze
from .test_skew import settings

PRODUCTS = [{"product_id": "P1", "schm_type": "SA"}, {"product_id": "P2", "schm_type": "LD"}]


def day(text):
    return dt.datetime.fromisoformat(text)


def version(branch, when, balance="10", flag="N", landed=None, account="A1", product="P1", schm="SA", crncy="NPR"):
    return {"account_id": account, "branch_id": branch, "account_balance": Decimal(balance), "lchg_time": when and day(when),
            "ingested_at": day(landed or when or "2025-01-01"), "acct_cls_flg": flag, "product_id": product, "schm_type": schm,
            "acct_crncy_code": crncy}


def txn(tran_id, created, amount, branch="B9", particular="Cash Deposit", crncy="NPR", account="A1"):
    return {"tran_id": tran_id, "account_id": account, "branch_id": branch, "tran_amount": Decimal(amount), "tran_crncy": crncy,
            "tran_date": day(created).date(), "tran_particular": particular, "created_date": day(created), "ingested_at": day(created)}


def model(spark, accounts, transactions):
    return Model(bronze(spark, account=accounts, transactions=transactions, product=PRODUCTS))


def test_statement_numbers_lines_per_month_and_carries_the_total_on(spark):
    m = model(spark, [version("B1", "2025-01-01")], [
        txn("T2", "2025-01-05 10:00", "5"), txn("T1", "2025-01-05 10:00", "7"), txn("T3", "2025-01-05 09:00", "1", particular="ATM Withdrawal"),
        txn("T4", "2025-01-31 23:59", "2", crncy="CHF"), txn("T5", "2025-02-01 00:00", "3")])
    got = {r.tran_id: (r.statement_month, r.line_no, r.signed_amount_npr, r.running_npr) for r in ledgers.account_statements(m.fct_transactions).collect()}
    one = Decimal("1.00") if got["T3"][2] > 0 else Decimal("-1.00")
    assert got["T3"] == ("2025-01", 1, one, one)
    assert got["T1"] == ("2025-01", 2, Decimal(7), one + 7) and got["T2"] == ("2025-01", 3, Decimal(5), one + 12)
    assert got["T4"] == ("2025-01", 4, None, one + 12)
    assert got["T5"] == ("2025-02", 1, Decimal(3), one + 15)


def test_busy_account_is_totalled_in_several_tasks(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("B"), F.col("id"))).otherwise(F.lit("A")).alias("account"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("on"), F.col("id"), F.lit(1).alias("one"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        out = running_totals(rows.repartition("account"), "account", "on", ["id"], "one", "total", restart=F.date_trunc("month", "on"), line="line")
        busy = [r for r in out.select("account", "total", F.spark_partition_id().alias("task")).collect() if r.account == "A"]
    assert len({r.task for r in busy}) > 4
    assert sorted(int(r.total) for r in busy) == list(range(1, 18_001))


def test_settlement_takes_the_home_branch_of_the_moment(spark):
    accounts = [version("B2", "2025-03-10 12:00"), version("B1", "2025-01-10 12:00"), version("B3", "2025-03-10 12:00", landed="2025-04-01"),
                version(None, "2025-06-01"), version("B7", None), version("B1", "2025-01-01", account="A2")]
    m = model(spark, accounts, [
        txn("before any", "2025-01-02", "1"), txn("first", "2025-01-20", "10"), txn("same moment", "2025-03-10 12:00", "100"),
        txn("just before", "2025-03-10 11:59:59.999999", "1000"), txn("much later", "2025-05-05", "5"), txn("no home", "2025-06-02", "5"),
        txn("at home", "2025-05-06", "5", branch="B3"), txn("no branch", "2025-05-06", "5", branch=None),
        txn("no rate", "2025-01-21", "7", crncy="CHF"), txn("only no rate", "2025-02-01", "7", crncy="CHF", account="A2")])
    got = {(r.month, r.home_branch_id): (r.txn_count, r.value_npr) for r in ledgers.interbranch_settlement(m.fct_transactions, m.bronze.account).collect()}
    assert got == {("2025-01", "B1"): (3, Decimal(11)), ("2025-02", "B1"): (1, None), ("2025-03", "B1"): (1, Decimal(1000)),
                   ("2025-03", "B3"): (1, Decimal(100)), ("2025-05", "B3"): (1, Decimal(5))}


def test_as_of_equals_a_search_per_event(spark):
    rng = random.Random(1)
    start = dt.datetime(2025, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rng.randrange(6000))
    versions = list({(rng.choice("abc"), moment()): i for i in range(60)}.items())
    versions = [(k, t, i) for (k, t), i in versions]
    events = [(i, rng.choice("abcd"), moment()) for i in range(500)]
    known = spark.createDataFrame(versions, "k string, since_when timestamp_ntz, v int")
    asked = spark.createDataFrame(events, "id int, k string, at timestamp_ntz")
    for unit in ("day", "month", "year"):
        got = {r.id: r.v for r in as_of(asked, known, "k", "at", "since_when", ["v"], unit).collect()}
        for i, k, t in events:
            mine = sorted((s, v) for key, s, v in versions if key == k)
            assert got[i] == next((v for s, v in reversed(mine) if s <= t), mine[0][1] if mine else None)


def test_month_end_balances_follow_moves_closures_and_gaps(spark):
    accounts = [version("B1", "2022-06-01", "10"), version("B1", "2023-02-03", "20"), version("B2", "2023-02-28 23:59", "30"),
                version("B2", "2023-04-01", "40", flag="Y"), version("B2", "2023-06-01", "50"), version("B2", "2023-07-01", "-1"),
                version("B1", "2023-03-05", "-70", account="L1", product="P2", schm="LD"),
                version(None, "2023-05-31", "5", account="X", product="unknown"), version("B1", "2023-03-01", "9", account="C", crncy="CHF")]
    m = model(spark, accounts, [])
    trend = ledgers.balance_trend(m.bronze.account, m.dim_product, m.bronze.rates, "2023-01", "2023-07")
    got = {(r.month, r.branch_id): (r.open_accounts, int(r.casa_npr), int(r.term_deposit_npr), int(r.loans_npr)) for r in trend.collect()}
    loans = {(f"2023-0{i}", "B1"): (2, 0, 0, 70) for i in range(3, 8)}
    unknown = {(f"2023-0{i}", None): (1, 0, 0, 0) for i in range(5, 8)}
    assert got == {("2023-01", "B1"): (1, 10, 0, 0), ("2023-02", "B2"): (1, 30, 0, 0), ("2023-03", "B2"): (1, 30, 0, 0),
                   ("2023-06", "B2"): (1, 50, 0, 0), **loans, **unknown}


def test_trend_agrees_with_balances_of_one_day(spark, data_dir):
    from ledgerloom import jobs

    folder = f"{data_dir}/sf0.001"
    june = {r.branch_id: r.open_accounts for r in jobs.balance_trend(spark, folder).where("month = '2025-06'").collect()}
    then = jobs.point_in_time_balances(spark, folder, "2025-06-30 23:59:59.999999").where("NOT is_closed").groupBy("branch_id").count()
    assert june == {r.branch_id: r["count"] for r in then.collect()}
