"""How far back an incremental run must look: the transaction feed replayed for several lookbacks at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import normalize_id

LOOKBACKS = (0, 1, 3, 7, 14, 30, 90, 180)


def _constant(values: Sequence[object], kind: str) -> Column:
    """An array literal; the optimiser evaluates it once."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def lookback_coverage(raw: DataFrame, lookbacks: Sequence[int] = LOOKBACKS) -> DataFrame:
    """Per lookback in days: transactions that daily runs would never read, and rows that they would read again.

    There is one run per landing day.  Its mark is the latest ``created_date`` landed on earlier days, and
    it reads all rows landed so far that were created at or after the mark minus the lookback; the first
    run reads everything.  Since the mark never falls, the runs that read a row follow one another: from
    the day it landed to the last run whose mark is at most its creation time plus the lookback.  That run
    is looked up in a list of the marks, which has one entry per landing day, so the feed is read once for
    all days and lookbacks.  Transactions are told apart by normalised id; rows without one only count as
    rows read again.
    """
    landed = F.to_date("ingested_at")
    days = sorted(raw.groupBy(landed.alias("day")).agg(F.max("created_date").alias("latest")).collect())
    runs = {row.day: number for number, row in enumerate(days)}
    marks = list(accumulate((row.latest for row in days[:-1]), max))  # of the second run and later ones
    out = [F.lit(n).cast("int").alias("lookback_days") for n in lookbacks]
    if not days:
        empty = raw.sparkSession.range(len(lookbacks)).select(F.get(F.array(*out), F.col("id").cast("int")).alias("lookback_days"))
        return empty.select("lookback_days", *[F.lit(0).cast("bigint").alias(c) for c in ("missed_transactions", "rows_reread")])

    # For each calendar day: how many marks lie before it, and how many up to its end.
    first, last = days[0].day, days[-1].day
    run_of = _constant([runs.get(first + dt.timedelta(i), -1) for i in range((last - first).days + 1)], "int")
    known = marks or [dt.datetime.max]
    begin, end = known[0].date(), known[-1].date()
    span = 1 if not marks else (end - begin).days + 1
    before = [0] * (span + 1)
    for mark in marks:
        before[(mark.date() - begin).days + 1] += 1
    before = list(accumulate(before))
    until, all_marks = _constant(before, "int"), _constant(known, "timestamp_ntz")

    def last_run(time: Column) -> Column:
        """The number of marks at or before ``time``, which is the last run that reads a row of that time."""
        day = F.datediff(time, F.lit(begin))
        at = F.get(until, day)
        same_day = F.slice(all_marks, at + 1, F.get(until, day + 1) - at)
        exact = at + F.size(F.filter(same_day, lambda mark: mark <= time))
        return F.when(day < 0, 0).when(day >= span, len(marks)).otherwise(exact)

    landing_run = F.get(run_of, F.datediff(landed, F.lit(first)))
    later = [(last_run(F.col("created_date") + F.expr(f"INTERVAL {n} DAY")) - landing_run).alias(f"later_{n}") for n in lookbacks]
    rows = raw.select(normalize_id("tran_id").alias("tran_id"), *later)
    per_id = rows.groupBy("tran_id").agg(*[F.max(f"later_{n}").alias(f"most_{n}") for n in lookbacks],
                                         *[F.sum(F.greatest(f"later_{n}", F.lit(0))).alias(f"again_{n}") for n in lookbacks])
    counts = per_id.agg(*[F.count(F.when(F.col("tran_id").isNotNull() & (F.col(f"most_{n}") < 0), 1)).alias(f"missed_{n}") for n in lookbacks],
                        *[F.sum(f"again_{n}").alias(f"again_{n}") for n in lookbacks])
    table = F.array(*[F.struct(F.lit(n).cast("int").alias("lookback_days"), F.col(f"missed_{n}").cast("bigint").alias("missed_transactions"),
                               F.col(f"again_{n}").cast("bigint").alias("rows_reread")) for n in lookbacks])
    return counts.select(F.explode(table).alias("t")).select("t.*")
