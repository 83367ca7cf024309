"""Relational building blocks shared by every layer of the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import KPI_COLUMNS, KPI_VALUE, NPR_AMOUNT
from ledgerloom.session import shared_dir

# Lookup tables (rates, branches, products) are joined without a broadcast hint.
# Spark broadcasts a join side only when its estimated size is below
# ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks the size
# measured at run time, so a lookup that grows large falls back to a shuffled join
# instead of exhausting executor memory.


def keep_first(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Keep the top-ranked row per ``key`` and drop rows whose key is NULL.

    ``order_by`` must fully state the ranking, NULL placement included.  Spark plans
    ``row_number() == 1`` as a partial top-1 before the shuffle and a final one after
    it, so each key's rows are reduced map-side.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def require_parent(child: DataFrame, parent: DataFrame, key: str, carry: Iterable[str] = ()) -> DataFrame:
    """Keep ``child`` rows whose ``key`` exists in ``parent``.

    With no ``carry`` columns this is a left semi join; otherwise an inner join that
    brings the listed parent columns along.  ``parent`` must be unique on ``key``.
    """
    carry = list(carry)
    if not carry:
        return child.join(parent.select(key), key, "left_semi")
    return child.join(parent.select(key, *carry), key, "inner")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of ``key`` in ``child`` that ``parent`` lacks, stored.

    Orphans are few even where parents are many.  As a stored list their size is known before a
    join with them is planned: a short list is broadcast, and the child rows stay where they are.
    """
    return stored_list(missing_from(child.select(key).where(F.col(key).isNotNull()).distinct(), parent, key), "orphans")


def stored_list(keys: DataFrame, kind: str) -> DataFrame:
    """``keys`` computed once and read back from a fresh shared folder, so that joins with them are planned by their size."""
    path = f"{shared_dir(keys.sparkSession)}/{kind}-{uuid.uuid4().hex}"
    keys.write.option("compression", "zstd").parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def without_orphans(child: DataFrame, orphans: DataFrame, key: str) -> DataFrame:
    """``child`` rows whose ``key`` is neither NULL nor in ``orphans``, a list from ``orphan_keys``."""
    return child.where(F.col(key).isNotNull()).join(orphans, key, "left_anti")


def missing_from(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` has no equal value in ``right``; a NULL key never matches."""
    right_key = right_key or key
    r = right.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull())
    return left.join(r, left[key] == r["__k"], "left_anti")


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount: str,
    currency: str,
    out: str,
    rate_out: str | None = None,
) -> DataFrame:
    """Add ``out`` = round(amount x rate, 2), half away from zero, as ``decimal(22,2)``.

    The rate is the one whose ``currency_code`` equals ``currency`` exactly.  A missing
    rate gives NULL, never an implied rate of 1.  ``rates`` must be unique on
    ``currency_code``.  The rate table is a few hundred rows at most, so the planner
    broadcasts it and the amounts never shuffle.
    """
    r = rates.select(F.col("currency_code").alias("__fx_code"), F.col("rate_to_npr").alias("__fx_rate"))
    joined = df.join(r, F.col(currency) == F.col("__fx_code"), "left")
    joined = joined.withColumn(out, F.round(F.col(amount) * F.col("__fx_rate"), 2).cast(NPR_AMOUNT))
    if rate_out:
        joined = joined.withColumnRenamed("__fx_rate", rate_out)
    return joined.drop("__fx_code", "__fx_rate")


def stack_kpis(*frames: DataFrame) -> DataFrame:
    """Union KPI frames into the long ``(kpi_code, grain, grain_value, kpi_value)`` shape.

    Every value is cast to ``decimal(38,12)`` first so that no union narrows the
    scale; NULL values and duplicate rows are kept.
    """
    cast = [
        f.select(
            F.col("kpi_code").cast("string"),
            F.col("grain").cast("string"),
            F.col("grain_value").cast("string"),
            F.col("kpi_value").cast(KPI_VALUE),
        )
        for f in frames
    ]
    out = cast[0]
    for f in cast[1:]:
        out = out.unionByName(f)
    return out.select(*KPI_COLUMNS)


def distinct_values(*columns: tuple[DataFrame, str], name: str = "value") -> DataFrame:
    """Distinct union of one column from several frames, as a single column ``name``."""
    parts = [df.select(F.col(c).cast("string").alias(name)) for df, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def lookup(df: DataFrame, **equals: object) -> DataFrame:
    """Filter a published table by exact column values; Spark pushes the filter to the scan."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)
