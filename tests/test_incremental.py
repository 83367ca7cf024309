"""Multi-run scenarios of the incremental operators and the table store."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.incremental import (
    append_new,
    merge_upsert,
    newer_than,
    snapshot_scd2,
    sync_columns,
    within_lookback,
)
from ledgerloom.plans import silver, warehouse
from ledgerloom.plans.model import Model
from ledgerloom.schemas import HISTORY_CHECK_COLUMNS, HISTORY_COLUMNS
from ledgerloom.sources.store import TableStore

from .helpers import bronze, rows, table

T1 = dt.datetime(2025, 1, 1, 9, 0)
PRODUCTS = [{"product_id": "P1", "schm_type": "SA"}, {"product_id": "P3", "schm_type": "LD"}]


def acc(aid, balance, when, landed=None, lien="0", branch="BR1", schm="SA"):
    return {"account_id": aid, "customer_id": "C1", "branch_id": branch, "product_id": "P1", "schm_type": schm,
            "account_balance": Decimal(balance), "lien_amt": Decimal(lien), "acct_cls_flg": "N",
            "lchg_time": when, "ingested_at": landed or when}


def staged_accounts(spark, rows):
    products = silver.stg_product(table(spark, "bronze_product", PRODUCTS))
    return silver.stg_account(table(spark, "bronze_account", rows), products), products


def merge_second_run(spark, first, second):
    target, products = staged_accounts(spark, first)
    raw = table(spark, "bronze_account", first + second)
    batch = silver.stage_accounts(silver.normalized_accounts(newer_than(raw, target)), products)
    return {r.account_id: r for r in merge_upsert(target, batch, "account_id").collect()}


def test_high_water_replaces_newer_and_misses_equal_or_older(spark):
    first = [acc("A1", "10", T1), acc("A2", "20", T1 + dt.timedelta(hours=1))]
    second = [acc("A1", "11", T1 + dt.timedelta(hours=2)),
              acc("A2", "21", T1 + dt.timedelta(hours=1), landed=T1 + dt.timedelta(days=9)),
              acc("A3", "30", T1 - dt.timedelta(days=5), landed=T1 + dt.timedelta(days=9))]
    got = merge_second_run(spark, first, second)
    assert got["A1"].account_balance == Decimal("11.00")
    assert got["A2"].account_balance == Decimal("20.00")
    assert "A3" not in got


def test_ineligible_new_version_keeps_the_old_row(spark):
    first = [acc("A1", "10", T1)]
    second = [acc("A1", "-5", T1 + dt.timedelta(hours=2))]
    assert merge_second_run(spark, first, second)["A1"].account_balance == Decimal("10.00")


def test_rerunning_the_merge_changes_nothing(spark):
    rows = [acc("A1", "10", T1), acc("A2", "5", T1)]
    target, products = staged_accounts(spark, rows)
    raw = table(spark, "bronze_account", rows)
    batch = silver.stage_accounts(silver.normalized_accounts(newer_than(raw, target)), products)
    assert batch.count() == 0
    assert sorted(merge_upsert(target, batch, "account_id").collect()) == sorted(target.collect())


def test_lookback_bound_is_inclusive_to_the_microsecond(spark):
    top = dt.datetime(2025, 3, 10, 12, 0)
    rows = [{"tran_id": t, "created_date": c, "ingested_at": c} for t, c in (
        ("T0", top), ("T1", top - dt.timedelta(days=3)), ("T2", top - dt.timedelta(days=3, microseconds=1)))]
    raw = table(spark, "bronze_hist_transactional", rows)
    target = raw.where(F.col("tran_id") == "T0")
    assert sorted(r.tran_id for r in within_lookback(raw, target).collect()) == ["T0", "T1"]


def test_append_ignores_known_ids_and_is_idempotent(spark):
    target = spark.createDataFrame([("T1", 1)], "tran_id string, v int")
    batch = spark.createDataFrame([("T1", 2), ("T2", 3)], "tran_id string, v int")
    new = append_new(target, batch, "tran_id")
    assert [tuple(r) for r in new.collect()] == [("T2", 3)]
    assert append_new(target.unionByName(new), batch, "tran_id").count() == 0


def test_schema_sync_adds_null_column_and_keeps_types(spark):
    target = spark.createDataFrame([("A1", Decimal("1.00"))], "account_id string, b decimal(15,2)")
    batch = spark.createDataFrame([("A2", Decimal("2.00"), T1)], "account_id string, b decimal(15,2), ts timestamp_ntz")
    out = merge_upsert(target, batch, "account_id")
    assert sync_columns(target, batch).schema == batch.schema
    assert sorted((r.account_id, r.ts) for r in out.collect()) == [("A1", None), ("A2", T1)]


def test_snapshot_versions_checked_changes_only(spark):
    run1, run2, run3 = "2026-01-01 00:00:00", "2026-02-01 00:00:00", "2026-03-01 00:00:00"
    first, _ = staged_accounts(spark, [acc("A1", "10", T1), acc("A2", "20", T1), acc("A3", "30", T1)])
    h1 = snapshot_scd2(None, first, "account_id", HISTORY_COLUMNS, HISTORY_CHECK_COLUMNS, run1)
    later = [acc("A1", "11", T1 + dt.timedelta(days=1)), acc("A2", "20", T1 + dt.timedelta(days=1), lien="5")]
    second, _ = staged_accounts(spark, later + [acc("A4", "40", T1)])
    h2 = snapshot_scd2(h1, second, "account_id", HISTORY_COLUMNS, HISTORY_CHECK_COLUMNS, run2)
    rows = sorted((r.account_id, str(r.valid_from), str(r.valid_to)) for r in h2.collect())
    assert rows == [("A1", "2026-01-01 00:00:00", "2026-02-01 00:00:00"), ("A1", "2026-02-01 00:00:00", "None"),
                    ("A2", "2026-01-01 00:00:00", "None"), ("A3", "2026-01-01 00:00:00", "None"),
                    ("A4", "2026-02-01 00:00:00", "None")]
    h3 = snapshot_scd2(h2, second, "account_id", HISTORY_COLUMNS, HISTORY_CHECK_COLUMNS, run3)
    assert h3.count() == h2.count()


def test_store_keeps_versions_and_tags(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    df1 = spark.createDataFrame([(1,)], "x int")
    store.replace(df1, "silver/t")
    store.append(spark.createDataFrame([(2,)], "x int"), "silver/t", tag="run:1")
    assert sorted(r.x for r in store.read("silver/t").collect()) == [1, 2]
    assert store.has_tag("silver/t", "run:1")
    # a new process sees the same committed state
    again = TableStore(spark, f"{scratch}/wh")
    assert again.version("silver/t") == 1 and again.has_tag("silver/t", "run:1")
    # reading and replacing the same table: the old version stays readable until the new one is committed
    old = again.read("silver/t")
    again.replace(old.withColumn("x", F.col("x") * 10), "silver/t")
    assert sorted(r.x for r in again.read("silver/t").collect()) == [10, 20]
    assert not again.has_tag("silver/t", "run:1")


def test_incremental_run_restarts_without_duplicates(spark, scratch):
    accounts = [acc("A1", "10", T1), acc("A2", "20", T1 + dt.timedelta(days=1), landed=dt.datetime(2026, 2, 1))]
    day = dt.date(2025, 1, 1)
    txns = [{"tran_id": f"T{i}", "account_id": "A1", "tran_amount": Decimal("1"), "tran_date": day,
             "tran_particular": "Cash Deposit", "created_date": T1, "modified_date": T1,
             "ingested_at": T1 if i < 2 else dt.datetime(2026, 2, 1)} for i in range(4)]
    b = bronze(spark, product=PRODUCTS, account=accounts, transactions=txns,
               branch=[{"branch_id": "BR1", "province": "p", "branch_name": "b"}])
    store = TableStore(spark, f"{scratch}/wh")
    warehouse.full_build(store, b.landed_before("2026-01-01 00:00:00"), "2026-12-31", "2026-01-01 00:00:00")
    m = warehouse.incremental_run(store, b, "2026-12-31", "2027-05-01 00:00:00")
    first = sorted(tuple(r) for r in m.kpi_summary.collect())
    assert store.read("silver/stg_transactions").count() == 4
    # the same run again (as after a stop) applies nothing twice
    again = warehouse.incremental_run(TableStore(spark, f"{scratch}/wh"), b, "2026-12-31", "2027-05-01 00:00:00")
    assert store.read("silver/stg_transactions").count() == 4
    assert sorted(tuple(r) for r in again.kpi_summary.collect()) == first
    assert TableStore(spark, f"{scratch}/wh").read("snapshots/snap_account").count() == 2
    assert Model(b).stg_account.count() == 2


def test_materialize_as_view_or_table(spark, scratch):
    from ledgerloom.sources.store import materialize

    store = TableStore(spark, f"{scratch}/wh")
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(store, df, "silver", "t", kind="view").count() == 1
    assert spark.table("silver_t").count() == 1
    assert materialize(store, df, "gold", "t").count() == 1 and store.version("gold/t") == 1


def test_appends_only_append_and_compaction_is_explicit(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    for i in range(70):
        store.append(spark.range(i, i + 1), "silver/t", tag=f"batch:{i}")
    assert store.version("silver/t") == 1 and len(store.segments("silver/t")) == 70
    assert sorted(r.id for r in store.read("silver/t").collect()) == list(range(70))
    store.compact("silver/t")
    assert len(store.segments("silver/t")) == 1 and store.has_tag("silver/t", "batch:69")
    assert store.read("silver/t").count() == 70


def test_half_written_commit_does_not_stop_readers(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    store.replace(spark.range(3), "silver/t")
    with open(f"{scratch}/wh/_commits/silver~t-v000002-s000000.json.0.tmp", "w") as f:
        f.write('{"table": "silv')  # as a process that died while writing leaves it
    assert TableStore(spark, f"{scratch}/wh").read("silver/t").count() == 3


def test_store_publishes_from_many_threads(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    store = TableStore(spark, f"{scratch}/wh")
    frames = {f"gold/t{i}": spark.createDataFrame([(i,)], "x int") for i in range(6)}
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda item: store.replace(item[1], item[0]), frames.items()))
    fresh = TableStore(spark, f"{scratch}/wh")
    assert all(fresh.version(t) == 1 and store.version(t) == 1 for t in frames)
    assert sorted(fresh.read(t).first().x for t in frames) == list(range(6))


def test_store_never_reuses_a_left_over_version_folder(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    # a folder an interrupted write left behind, never committed
    spark.createDataFrame([(99,)], "x int").write.parquet(f"{scratch}/wh/silver/t/v000001/s000000")
    store.replace(spark.createDataFrame([(1,)], "x int"), "silver/t")
    assert store.version("silver/t") == 2
    assert [r.x for r in store.read("silver/t").collect()] == [1]
    assert spark.read.parquet(f"{scratch}/wh/silver/t/v000001/s000000").count() == 1


def test_full_refresh_recovers_what_the_watermarks_missed(spark, data_dir, scratch):
    import os

    from ledgerloom.plans.checks import missing_accounts, missing_transactions
    from ledgerloom.plans.model import Bronze

    b = Bronze.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, f"{scratch}/wh")
    warehouse.full_build(store, b.landed_before("2026-01-01 00:00:00"), "2026-12-31", "2026-01-01 00:00:00")
    m = warehouse.incremental_run(store, b, "2026-12-31", "2027-05-01 00:00:00")
    assert missing_transactions(b.transactions, m.stg_account, m.stg_transactions).count() > 0
    refreshed = warehouse.full_refresh(store, b, "2026-12-31")
    assert missing_accounts(b.account, refreshed.stg_account).count() == 0
    assert missing_transactions(b.transactions, refreshed.stg_account, refreshed.stg_transactions).count() == 0
    assert rows(store.read("silver/stg_transactions").collect()) == rows(Model(b).stg_transactions.collect())
