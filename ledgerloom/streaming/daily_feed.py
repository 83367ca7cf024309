"""Daily landing feeds processed with Structured Streaming.

The account and transaction feeds are read as file streams.  Each landing day is one
logical batch: the day's rows are filtered by the watermark the state had after the
previous day, staged within the day, and merged (accounts) or appended
(transactions).  A Spark micro-batch may carry several landing days, for example
when a backlog is replayed; ``foreachBatch`` then applies the days in order with set
operations rather than one Spark job per day:

* accounts: the high-water mark after day d is the running maximum, over days up to
  d, of the latest change time among that day's eligible newest versions, so every
  day's threshold comes from one window over a small per-day table;
* transactions: the lookback bound of day d depends on which rows earlier days
  appended.  Thresholds are found by fixed-point iteration: derive the appended rows
  from the current per-day thresholds, recompute the thresholds, repeat until they
  no longer change.  Day d's threshold depends only on earlier days, so the fixed
  point is unique and equals the day-by-day result.

A landing day may arrive in parts.  The newest day therefore stays open: its raw rows are
kept, and so is the position of every table before it.  When more of it arrives, the whole
day is applied anew from there, with the same result as if it had come at once.

Progress is recorded twice: Spark's checkpoint tracks which input was consumed, and the
store logs every completed micro-batch with the positions its tables then had.  A batch
that Spark replays after a failure starts from the logged positions, whatever the failed
attempt wrote.  Batches are told apart by an id kept in the checkpoint folder and their
number, so a stream that continues with a new checkpoint folder, and reads the feed from its
beginning again, skips the days already closed and misses none that are new.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.constants import LOOKBACK_DAYS, WATERMARK_FLOOR
from ledgerloom.functions import month_label
from ledgerloom.operators.incremental import high_water_mark, merge_upsert, ts_literal
from ledgerloom.operators.relational import keep_first, orphan_keys, stored_list, without_orphans
from ledgerloom.plans import silver
from ledgerloom.plans.gold import fct_transactions
from ledgerloom.schemas import (
    BRONZE_SCHEMAS,
    HISTORY_CHECK_COLUMNS,
    HISTORY_COLUMNS,
    KPI_VALUE,
    STG_ACCOUNT_COLUMNS,
)
from ledgerloom.plans.kpis import monthly_totals_to_kpis
from ledgerloom.sources.store import FileSystem, TableStore

ACCOUNTS = "silver/stg_account"
HISTORY = "snapshots/snap_account"
TRANSACTIONS = "silver/stg_transactions"
MONTHLY = "gold/monthly_transaction_totals"

Positions = dict[str, tuple[int, int]]  # where tables stand in the store's commit log
NOWHERE = (0, 0)


def _floor() -> F.Column:
    return F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")


def _day() -> F.Column:
    return F.to_date("ingested_at")


def read_feed(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """The raw feed landing in ``folder`` as a stream of Parquet files.

    ``file_glob`` restricts the files read (for a folder shared by several feeds);
    ``max_files_per_trigger`` bounds the files per micro-batch; ``recursive`` also
    reads files landing in sub-folders (for example one folder per landing day).
    """
    reader = spark.readStream.schema(BRONZE_SCHEMAS[table])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_feed(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The feed stored as ``<table>.parquet`` in ``source``, a single file or a folder of files."""
    path = f"{source}/{table}.parquet"
    if FileSystem(spark, source).is_folder(path):
        return read_feed(spark, path, table, recursive=True)
    return read_feed(spark, source, table, file_glob=f"{table}.parquet")


def run_stream(feed: DataFrame, handler: DailyFeed, checkpoint: str) -> None:
    """Process everything available in ``feed`` with ``handler`` and stop."""
    files, name = FileSystem(feed.sparkSession, checkpoint), f"{checkpoint}/feed-id"
    if not files.exists(name):
        files.create(name, uuid.uuid4().hex)
    handler.feed_id = files.read(name)
    q = (feed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


class DailyFeed:
    """``foreachBatch`` handler that applies landing days in order and keeps the newest one open.

    ``tables`` are the tables that a feed keeps; ``apply`` brings them forward from given positions.
    """

    store: TableStore
    tables: tuple[str, ...] = ()
    feed_id = ""

    def apply(self, rows: DataFrame, at: Positions) -> None:
        raise NotImplementedError

    def before(self, table: str, at: Positions) -> DataFrame | None:
        """The rows of ``table`` at its position in ``at``; None if it did not exist."""
        return self.store.read(table, at[table]) if at[table] != NOWHERE else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log, open_rows, tag = f"work/log/{self.tables[0]}", f"work/open_day/{self.tables[0]}", f"{self.feed_id}:{batch_id}"
        if self.store.has_tag(log, tag):
            return
        known = json.loads(self.store.read(log).first()["state"]) if self.store.exists(log) else None
        start: Positions = {t: NOWHERE for t in self.tables}
        rows, replayed = batch, None
        if known is not None:
            newest = _dt.date.fromisoformat(known["day"])
            # A new checkpoint reads the feed from its beginning: days closed by then come again.
            replayed = known["replayed"] if known["feed"] == self.feed_id else known["day"]
            late = batch.where(_day() < F.lit(newest))
            if replayed:
                late = late.where(_day() >= F.lit(_dt.date.fromisoformat(replayed)))
            first_late = late.agg(F.min(_day())).first()[0]
            if first_late is not None:
                raise ValueError(f"{self.tables[0]}: rows of landing day {first_late} arrived after {newest} was "
                                 "applied; run a full refresh")
            rows = batch.where(_day() >= F.lit(newest))
            again = not rows.where(_day() == F.lit(newest)).isEmpty()
            start = {t: tuple(p) for t, p in known["before" if again else "after"].items()}
            if again:
                rows = rows.unionByName(self.store.read(open_rows, tuple(known["rows"])))
        last = rows.agg(F.max(_day())).first()[0]
        if last is None:
            return
        closed = rows.where(_day() < F.lit(last))
        before = start
        if not closed.isEmpty():
            self.apply(closed, start)
            before = {t: self.store.position(t) for t in self.tables}
        self.apply(self.store.replace(rows.where(_day() == F.lit(last)), open_rows), before)
        state = {"day": last.isoformat(), "feed": self.feed_id, "replayed": replayed, "before": before,
                 "after": {t: self.store.position(t) for t in self.tables}, "rows": self.store.position(open_rows)}
        self.store.replace(batch.sparkSession.createDataFrame([(json.dumps(state),)], "state string"), log, tag)


# --- accounts --------------------------------------------------------------------

def account_changes(batch: DataFrame, products: DataFrame, state: DataFrame | None) -> DataFrame:
    """The staged account rows that each landing day of ``batch`` upserts, with their
    ``day``: per account and day, the newest version, kept when it is newer than the
    state's high-water mark as it stood after the previous day and passes the
    staging rules."""
    rows = silver.normalized_accounts(batch).withColumn("day", _day())
    w = Window.partitionBy("account_id", "day").orderBy(*silver.account_order())
    newest = (rows.where(F.col("account_id").isNotNull())
              .withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
              .withColumn("__eligible", F.coalesce(silver.account_is_eligible(), F.lit(False))))
    per_day = newest.groupBy("day").agg(F.max(F.when(F.col("__eligible"), F.col("lchg_time"))).alias("__best"))
    start = None if state is None else high_water_mark(state, "lchg_time")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("__best").over(before)
    if start is not None:
        prev = F.greatest(prev, ts_literal(start))
    first_day = F.row_number().over(Window.orderBy("day")) == 1
    # Days are few (bounded by the calendar span of one micro-batch), so this
    # single-partition window stays small whatever the data volume.
    thresholds = per_day.select(
        "day",
        F.when(F.lit(state is None) & first_day, F.lit(None)).otherwise(F.coalesce(prev, _floor())).alias("__mark"),
        (F.lit(state is None) & first_day).alias("__open"),
    )
    passing = newest.join(F.broadcast(thresholds), "day").where(
        F.col("__open") | (F.col("lchg_time") > F.col("__mark")))
    staged = passing.where(F.col("__eligible")).withColumn("is_closed", F.col("acct_cls_flg") == "Y")
    return silver.with_product_scheme(staged, products).select(*STG_ACCOUNT_COLUMNS, "day")


def history_versions(changes: DataFrame, history: DataFrame | None) -> DataFrame:
    """New account history after the daily snapshots of one micro-batch.

    The snapshot after day d runs at midnight starting day d+1.  A version opens when
    an account first appears or when a checked column differs, NULL-safely, from its
    previous state; the previous version closes when the next one opens.
    """
    key = "account_id"
    ts = F.to_timestamp_ntz(F.date_add("day", 1).cast("string"))
    ups = changes.select(*HISTORY_COLUMNS, "day", ts.alias("__ts"))
    if history is not None:
        open_v = history.where(F.col("valid_to").isNull()).select(
            F.col(key).alias("__ok"), *[F.col(c).alias(f"__o_{c}") for c in HISTORY_CHECK_COLUMNS])
        ups = ups.join(open_v, ups[key] == open_v["__ok"], "left")
    else:
        ups = ups.select("*", F.lit(None).cast("string").alias("__ok"),
                         *[F.lit(None).alias(f"__o_{c}") for c in HISTORY_CHECK_COLUMNS])
    w = Window.partitionBy(key).orderBy("day")
    same_as_prev = F.lit(True)
    for c in HISTORY_CHECK_COLUMNS:
        prev = F.lag(F.col(c)).over(w)
        first = F.row_number().over(w) == 1
        before = F.when(first, F.col(f"__o_{c}")).otherwise(prev)
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(before)
    has_before = (F.row_number().over(w) > 1) | F.col("__ok").isNotNull()
    opened = ups.withColumn("__new", ~has_before | ~same_as_prev).where(F.col("__new"))
    w2 = Window.partitionBy(key).orderBy("__ts")
    new_versions = opened.select(
        *HISTORY_COLUMNS,
        F.md5(F.concat_ws("|", F.col(key), F.col("__ts").cast("string"))).alias("scd_id"),
        F.col("__ts").alias("updated_at"), F.col("__ts").alias("valid_from"),
        F.lead("__ts").over(w2).alias("valid_to"),
    )
    if history is None:
        return new_versions
    first_new = new_versions.groupBy(key).agg(F.min("valid_from").alias("__close_at"))
    closed = history.join(first_new.withColumnRenamed(key, "__ck"),
                          (history[key] == F.col("__ck")) & history["valid_to"].isNull(), "left")
    closed = closed.withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("__close_at"))) \
        .select(*history.columns)
    return closed.unionByName(new_versions)


@dataclass
class AccountFeed(DailyFeed):
    """Keeps staged accounts and their history current."""

    store: TableStore
    products: DataFrame
    tables = (ACCOUNTS, HISTORY)

    def apply(self, rows: DataFrame, at: Positions) -> None:
        state = self.before(ACCOUNTS, at)
        changes = self.store.replace(account_changes(rows, self.products, state), "work/account_changes")
        self.store.replace(history_versions(changes, self.before(HISTORY, at)), HISTORY)
        latest = keep_first(changes, "account_id", [F.col("day").desc()]).select(*STG_ACCOUNT_COLUMNS)
        self.store.replace(latest if state is None else merge_upsert(state, latest, "account_id"), ACCOUNTS)


# --- transactions ----------------------------------------------------------------

def _appended(rows: DataFrame, thresholds: DataFrame, orphans: DataFrame, known: DataFrame | None) -> DataFrame:
    passing = rows.join(F.broadcast(thresholds), "day").where(
        F.col("__open") | (F.col("created_date") >= F.col("__bound")))
    w = Window.partitionBy("tran_id", "day").orderBy(*silver.transaction_order())
    winners = passing.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    eligible = without_orphans(winners.where(silver.transaction_is_eligible()), orphans, "account_id")
    if known is not None:
        eligible = eligible.join(known, "tran_id", "left_anti")
    return keep_first(eligible, "tran_id", [F.col("day").asc()])


def _bounds(days: list[_dt.date], appended_max: dict, start: _dt.datetime | None,
            first_batch: bool) -> list[tuple]:
    """Per day: the lookback bound (the mark after the previous day minus the
    lookback) and whether the day is the very first one, which is not filtered."""
    out, mark = [], start
    for i, d in enumerate(days):
        is_open = first_batch and i == 0
        base = mark if mark is not None else _dt.datetime.fromisoformat(WATERMARK_FLOOR)
        out.append((d, None if is_open else base - _dt.timedelta(days=LOOKBACK_DAYS), is_open))
        m = appended_max.get(d)
        if m is not None and (mark is None or m > mark):
            mark = m
    return out


def transaction_rows(batch: DataFrame) -> DataFrame:
    """Normalised transaction versions of a micro-batch with their landing ``day``.

    They are dealt out by id once: every later step compares rows of one id."""
    rows = silver.normalized_transactions(batch).where(F.col("tran_id").isNotNull()).withColumn("day", _day())
    return rows.repartition("tran_id")


def transaction_appends(rows: DataFrame, accounts: DataFrame, state: DataFrame | None,
                        held: list[DataFrame]) -> DataFrame:
    """The staged transactions each landing day of ``rows`` appends, with ``day``.

    ``rows`` comes from ``transaction_rows`` and should be persisted: it is read several
    times.  The first round takes all rows.  It starts from the latest bounds possible, so
    rows that pass them pass in every round, and later rounds take only the ids that have an
    older row.  What the result is read from is persisted and added to ``held``; the caller
    unpersists it after writing.
    """
    spark = rows.sparkSession
    # One row per landing day: bounded by the calendar span of the micro-batch.
    per_day = rows.groupBy("day").agg(F.max("created_date").alias("m")).orderBy("day").collect()
    days = [r["day"] for r in per_day]
    start = None if state is None else high_water_mark(state, "created_date")
    orphans = orphan_keys(rows, accounts, "account_id")
    known = None if state is None else stored_list(
        state.select("tran_id").join(rows.select("tran_id").distinct(), "tran_id", "left_semi"), "known")
    schema = "day date, __bound timestamp_ntz, __open boolean"

    def append(some: DataFrame, bounds: list[tuple]) -> tuple[DataFrame, dict]:
        appended = _appended(some, spark.createDataFrame(bounds, schema), orphans, known).persist()
        return appended, newest(appended)

    def newest(appended: DataFrame) -> dict:
        return {r["day"]: r["m"] for r in appended.groupBy("day").agg(F.max("created_date").alias("m")).collect()}

    # First guess: each day appends its newest row.
    floor = _dt.datetime.fromisoformat(WATERMARK_FLOOR)
    latest = _bounds(days, {r["day"]: max(r["m"] or floor, floor) for r in per_day}, start, state is None)
    first, got = append(rows, latest)
    held.append(first)
    bounds = _bounds(days, got, start, state is None)
    if bounds == latest:
        return first
    older = rows.join(F.broadcast(spark.createDataFrame(latest, schema)), "day").where(
        ~F.col("__open") & (F.col("created_date") < F.col("__bound")))
    open_ids = stored_list(older.select("tran_id").distinct(), "late")
    settled, unsettled = first.join(open_ids, "tran_id", "left_anti"), rows.join(open_ids, "tran_id", "left_semi")
    settled_newest = newest(settled)
    while True:  # each round settles at least the earliest open day
        appended, got = append(unsettled, bounds)
        new_bounds = _bounds(days, {d: max(m[d] for m in (settled_newest, got) if m.get(d) is not None)
                                    for d in days if settled_newest.get(d) or got.get(d)}, start, state is None)
        if new_bounds == bounds:
            held.append(appended)
            return settled.unionByName(appended)
        appended.unpersist()
        bounds = new_bounds


def add_monthly_totals(current: DataFrame | None, fct: DataFrame) -> DataFrame:
    """Add the monthly count, NPR value and net NPR flow of ``fct`` to ``current``.
    Sums skip NULL amounts and stay NULL only while every amount was NULL."""
    batch = fct.groupBy(month_label("tran_date").alias("grain_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("TXN_COUNT"),
        F.sum("tran_amount_npr").cast("decimal(38,2)").alias("TXN_VALUE"),
        F.sum("signed_amount_npr").cast("decimal(38,2)").alias("NET_CASH_FLOW"),
    )
    if current is None:
        return batch

    def plus(c: str):
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b).cast("decimal(38,2)").alias(c)

    j = current.alias("a").join(batch.alias("b"), "grain_value", "full_outer")
    return j.select("grain_value",
                    (F.coalesce(F.col("a.TXN_COUNT"), F.lit(0)) + F.coalesce(F.col("b.TXN_COUNT"), F.lit(0)))
                    .cast("bigint").alias("TXN_COUNT"),
                    plus("TXN_VALUE"), plus("NET_CASH_FLOW"))


@dataclass
class TransactionFeed(DailyFeed):
    """Appends staged transactions and keeps the monthly transaction totals current."""

    store: TableStore
    accounts: DataFrame
    rates: DataFrame
    tables = (TRANSACTIONS, MONTHLY)

    def apply(self, rows: DataFrame, at: Positions) -> None:
        state = self.before(TRANSACTIONS, at)
        versions = transaction_rows(rows).persist()
        held = [versions]
        appended = transaction_appends(versions, self.accounts, state, held)
        staged = self.store.replace(silver.classify_transactions(appended), "work/transaction_appends")
        for persisted in held:
            persisted.unpersist()
        fct = fct_transactions(staged, self.accounts, self.rates)
        self.store.replace(add_monthly_totals(self.before(MONTHLY, at), fct), MONTHLY)
        if state is None:
            self.store.share("work/transaction_appends", TRANSACTIONS)
        elif self.store.position(TRANSACTIONS) != at[TRANSACTIONS]:
            # An open day is applied anew, or an attempt failed: what was appended since gives way.
            self.store.replace(state.unionByName(staged), TRANSACTIONS)
        else:
            self.store.append(staged, TRANSACTIONS)


def monthly_kpis(totals: DataFrame) -> DataFrame:
    """The stored monthly totals in the long KPI shape."""
    return monthly_totals_to_kpis(totals).select(
        "kpi_code", "grain", "grain_value", F.col("kpi_value").cast(KPI_VALUE))
