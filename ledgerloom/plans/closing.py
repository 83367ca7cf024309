"""A transaction ledger by accounting month: closed months never change.

Late arrivals and later edits of old transactions are booked as adjustments in the month that is
still open when they land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_label, signed_amount, tran_direction
from ledgerloom.operators.relational import convert_currency
from ledgerloom.plans import silver
from ledgerloom.plans.model import Model
from ledgerloom.sources.store import TableStore

BOOKINGS = "gold/ledger_bookings"
CLOSING_DAYS = 5  # a month stays open this many days after its end
_AMOUNT = "decimal(38,2)"


def _month(time: str | Column) -> Column:
    return F.date_trunc("month", time).cast("date")


def bookings(raw_transactions: DataFrame, accounts: DataFrame, rates: DataFrame, after: str | None = None) -> DataFrame:
    """(month, tran_id, landed_at, tran_date, booked_npr): every change of what a transaction is worth, when it landed.

    After each landing a transaction's valid version is the one that staging would pick from its rows so
    far.  It is worth its signed NPR amount, or 0 where staging drops it or its currency has no rate.
    With ``after``, only changes that landed later are returned, and only the transactions that such
    landings touch are worked through.
    """
    rows = silver.normalized_transactions(raw_transactions).where(F.col("tran_id").isNotNull())
    if after is not None:
        later = F.col("ingested_at") > F.lit(after).cast("timestamp_ntz")
        rows = rows.join(rows.where(later).select("tran_id").distinct(), "tran_id", "left_semi")
    rows = rows.join(accounts.select("account_id", F.lit(True).alias("staged")), "account_id", "left")
    rows = convert_currency(rows, rates, "tran_amount", "tran_crncy", "npr").withColumn("direction", tran_direction("tran_particular"))
    worth = F.when(F.col("staged") & silver.transaction_is_eligible(), signed_amount("direction", "npr"))
    rows = rows.withColumn("worth", F.coalesce(worth, F.lit(0)).cast(_AMOUNT))

    # Many copies of a row landing together shrink to one before they meet in a task.
    landing = Window.partitionBy("tran_id", "ingested_at").orderBy(*silver.transaction_order())
    best = rows.withColumn("__first", F.row_number().over(landing)).where(F.col("__first") == 1)
    versions = Window.partitionBy("tran_id")
    ranked = best.withColumn("__rank", F.row_number().over(versions.orderBy(*silver.transaction_order())))
    in_time = versions.orderBy("ingested_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = ranked.select("tran_id", "ingested_at", F.min(F.struct("__rank", "tran_date", "worth")).over(so_far).alias("v"))
    change = F.col("v.worth") - F.coalesce(F.lag("v.worth").over(in_time), F.lit(0))
    changes = valid.withColumn("booked_npr", change.cast(_AMOUNT)).where(F.col("booked_npr") != 0)
    if after is not None:
        changes = changes.where(later)
    open_month = _month(F.col("ingested_at") - F.expr(f"INTERVAL {CLOSING_DAYS} DAYS"))
    return changes.select(month_label(F.greatest(_month("v.tran_date"), open_month)).alias("month"), "tran_id",
                          F.col("ingested_at").alias("landed_at"), F.col("v.tran_date").alias("tran_date"), "booked_npr")


def book_landed(store: TableStore, model: Model) -> DataFrame:
    """Book what landed since the last run; returns all stored bookings.

    Stored bookings are never rewritten: a run appends its own, in order of accounting month, and one
    without news appends nothing.  Accounts and rates are those of ``model``; a change of theirs alone
    books nothing.
    """
    stored = store.read_or_none(BOOKINGS)
    last = None if stored is None else stored.agg(F.max("landed_at")).first()[0]
    new = bookings(model.bronze.transactions, model.stored_accounts, model.bronze.rates, last and last.isoformat(" "))
    new = new.repartitionByRange("month", "tran_id").sortWithinPartitions("month")
    if stored is None:
        return store.replace(new, BOOKINGS)
    new = new.checkpoint()
    return stored if new.isEmpty() else store.append(new, BOOKINGS)


def month_totals(booked: DataFrame) -> DataFrame:
    """Per accounting month: bookings, their sum, and the part that belongs to earlier or unknown value dates."""
    own = F.coalesce(month_label("tran_date") == F.col("month"), F.lit(False))
    return booked.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"), F.sum("booked_npr").cast(_AMOUNT).alias("booked_npr"),
        F.sum(F.when(own, F.lit(0)).otherwise(F.col("booked_npr"))).cast(_AMOUNT).alias("adjustment_npr"))
