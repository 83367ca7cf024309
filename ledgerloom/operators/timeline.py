"""Operators on events and versions in time order that never gather a whole key in one task.

A busy account holds a large share of all transactions.  A window over the account alone would put
them all in one task.  These operators cut each key's rows into periods instead, work out in a small
table per key and period what each period starts from, and finish inside the periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key: str, period: str, within: Sequence[str], amount: str, total: str,
                   restart: Column, line: str) -> DataFrame:
    """Number and total the rows of each ``key`` in the order of ``period``, then ``within``.

    ``total`` is the sum of ``amount`` (NULL counts as 0) over this and all earlier rows of the key;
    ``line`` the row's position, from 1, among those of the key with the same value of ``restart``,
    an expression of ``period`` that never falls as periods go on.  ``key`` and ``period`` must not be
    NULL.  ``df`` is read twice.
    """
    value = F.coalesce(F.col(amount), F.lit(0)).cast("decimal(38,2)")
    sums = df.groupBy(key, period).agg(F.sum(value).cast("decimal(38,2)").alias("__value"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy(key, restart).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(key, period, F.coalesce(F.sum("__value").over(earlier).cast("decimal(38,2)"), F.lit(0)).alias("__value"),
                         F.coalesce(F.sum("__lines").over(same), F.lit(0)).alias("__lines"), F.lit(0).alias("__kind"))
    # What a period starts from is one more row in front of it.  So the rows move only once, and are
    # dealt out by key and period even if they arrive dealt by key alone.
    rows = df.select("*", value.alias("__value"), F.lit(1).cast("bigint").alias("__lines"), F.lit(1).alias("__kind"))
    merged = rows.unionByName(starts, allowMissingColumns=True).repartition(key, period)
    here = Window.partitionBy(key, period).orderBy("__kind", *within).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    done = merged.select("*", F.sum("__lines").over(here).alias(line), F.sum("__value").over(here).cast("decimal(38,2)").alias(total))
    return done.where(F.col("__kind") == 1).select(*df.columns, line, total)


def as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
          take: Sequence[str], unit: str = "month") -> DataFrame:
    """Add to each event the columns ``take`` of its key's version in force at ``event_time``.

    That is the latest version at or before it; an event before its key's first version takes the
    first, and one whose key has no version takes NULLs.  ``versions`` must be unique on key and time.
    Each ``unit`` of time starts from the last version before it, so a version is found however long
    ago it began, and a key's events are spread over its periods.  ``events`` are read twice.
    """
    def period(time: str) -> Column:
        return F.date_trunc(unit, F.col(time)).cast("timestamp_ntz").alias("__period")

    version = F.struct(F.col(version_time).alias("since"), *take)
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull()).select(
        key, period(version_time), version.alias("__version"))
    changes = known.groupBy(key, "__period").agg(F.min("__version").alias("first"), F.max("__version").alias("last"),
                                                 F.lit(False).alias("wanted"))
    asked = events.select(key, period(event_time)).distinct().select(
        key, "__period", F.lit(None).cast(changes.schema["first"].dataType).alias("first"),
        F.lit(None).cast(changes.schema["last"].dataType).alias("last"), F.lit(True).alias("wanted"))
    periods = changes.unionByName(asked).groupBy(key, "__period").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("wanted").alias("wanted"))
    by_key = Window.partitionBy(key)
    earlier = by_key.orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("last").over(earlier), F.min("first").over(by_key))
    starts = periods.withColumn("__version", start).where("wanted").select(key, "__period", "__version")

    event = F.struct(*[F.col(c) for c in events.columns])
    merged = events.select(key, period(event_time), F.col(event_time).alias("__time"), F.lit(2).alias("__kind"),
                           event.alias("__event"))
    merged = merged.unionByName(known.select(key, "__period", F.col("__version.since").alias("__time"),
                                             F.lit(1).alias("__kind"), "__version"), allowMissingColumns=True)
    merged = merged.unionByName(starts.select(key, "__period", F.lit(None).cast("timestamp_ntz").alias("__time"),
                                              F.lit(0).alias("__kind"), "__version"), allowMissingColumns=True)
    order = Window.partitionBy(key, "__period").orderBy(F.col("__time").asc_nulls_first(), "__kind")
    latest = F.last("__version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = merged.repartition(key, "__period").withColumn("__version", latest).where(F.col("__kind") == 2)
    return found.select("__event.*", *[F.col(f"__version.{c}").alias(c) for c in take])
