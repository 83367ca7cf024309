"""Properties of the warehouse: row order and session time zone do not change any
result, and rebuilding from unchanged input writes identical tables."""

import os

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import reference_sql as ref
from ledgerloom.plans import warehouse
from ledgerloom.plans.model import Bronze, Model
from ledgerloom.sources.store import TableStore

from .helpers import assert_same_rows, duck, rows


def _shuffled(b: Bronze) -> Bronze:
    def mix(df):
        return df.repartition(7).orderBy(F.rand(11))

    return Bronze(customer=mix(b.customer), branch=mix(b.branch), product=mix(b.product), account=mix(b.account),
                  card=mix(b.card), transactions=mix(b.transactions), rates=mix(b.rates))


def test_input_order_does_not_matter(spark, data_dir):
    b = Bronze.read(spark, os.path.join(data_dir, "odd"))
    plain, mixed = Model(b), Model(_shuffled(b))
    for name in ("stg_customer", "stg_branch", "stg_product", "stg_account", "stg_card", "stg_transactions",
                 "kpi_summary"):
        assert rows(plain.table(name).collect()) == rows(mixed.table(name).collect()), name


def test_watermarks_ignore_the_session_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in ((jobs.incr_high_water, ref.INCR_HIGH_WATER_SQL), (jobs.incr_lookback, ref.INCR_LOOKBACK_SQL),
                         (jobs.warehouse_incremental_run, ref.WAREHOUSE_INCREMENTAL_RUN_SQL)):
            assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rebuild_writes_identical_tables(spark, data_dir, scratch):
    b = Bronze.read(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, f"{scratch}/wh")
    warehouse.full_build(store, b, "2026-12-31", "2026-01-01 00:00:00")
    names = ["silver/stg_account", "silver/stg_transactions", "gold/fct_transactions", "gold/kpi_summary"]
    first = {n: rows(store.read(n).collect()) for n in names}
    warehouse.full_build(store, b, "2026-12-31", "2026-01-01 00:00:00")
    assert {n: rows(store.read(n).collect()) for n in names} == first
    assert store.version("gold/kpi_summary") == 2
