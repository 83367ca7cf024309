"""Incremental state operators: watermarks, upsert, append, schema alignment and
type-2 history.  The state is always the target table itself.

Only the watermark (one scalar) reaches the driver; it comes back into the plan as
a literal, so the filter on the raw timestamp is pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import LOOKBACK_DAYS, WATERMARK_FLOOR

_FLOOR = _dt.datetime.fromisoformat(WATERMARK_FLOOR)


def ts_literal(value: _dt.datetime):
    """A ``timestamp_ntz`` literal of a wall-clock time, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def high_water_mark(target: DataFrame, ts: str) -> _dt.datetime:
    """The target's latest ``ts``, or 1900-01-01 when it has none."""
    v = target.agg(F.max(ts).alias("m")).first()["m"]
    return v if v is not None else _FLOOR


def newer_than(source: DataFrame, target: DataFrame | None, ts: str = "lchg_time") -> DataFrame:
    """Raw rows whose ``ts`` is strictly newer than the target's latest one.

    Without a target (the first run) nothing is filtered.  Afterwards rows with an
    older, equal or NULL timestamp are not selected.
    """
    if target is None:
        return source
    mark = high_water_mark(target, ts)
    return source.where(F.col(ts) > ts_literal(mark))


def lookback_bound(target: DataFrame, ts: str, days: int = LOOKBACK_DAYS) -> _dt.datetime:
    return high_water_mark(target, ts) - _dt.timedelta(days=days)


def within_lookback(source: DataFrame, target: DataFrame | None, ts: str = "created_date",
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """Raw rows whose ``ts`` is at or after the target's latest ``ts`` minus ``days``.

    Without a target nothing is filtered; an empty target gives 1900-01-01 minus the
    lookback.  Older arrivals are skipped (the reconciliation check reports them).
    """
    if target is None:
        return source
    bound = lookback_bound(target, ts, days)
    return source.where(F.col(ts) >= ts_literal(bound))


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Align ``target`` with the batch schema: new columns appear as NULL, removed ones
    are dropped, and changed types are cast to the batch's."""
    cols = []
    for f in batch.schema.fields:
        if f.name in target.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``key``: a batch row replaces the whole old
    row, untouched rows stay, nothing is deleted.  ``batch`` must be unique on ``key``."""
    target = sync_columns(target, batch)
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch)


def append_new(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """The batch rows whose ``key`` is absent from the whole target.

    The anti join reads only the target's key column.  Appending the same batch again
    adds nothing, and later edits of a stored row are ignored.
    """
    if target is None:
        return batch
    return batch.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def snapshot_scd2(history: DataFrame | None, current: DataFrame, key: str, columns: Sequence[str],
                  check_cols: Sequence[str], run_ts: str) -> DataFrame:
    """Type-2 history of ``current`` as of ``run_ts``.

    A new key opens a version.  When any ``check_cols`` value differs from the open
    version (NULL-safely), that version is closed at ``run_ts`` and a new one opens
    at ``run_ts``.  Other changes are ignored and vanished keys stay open.  Each
    version carries ``scd_id``, ``updated_at``, ``valid_from`` and ``valid_to``.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    cur = current.select(*columns)

    def versions(df: DataFrame) -> DataFrame:
        return df.select(
            *columns,
            F.md5(F.concat_ws("|", F.col(key), F.lit(run_ts))).alias("scd_id"),
            ts.alias("updated_at"), ts.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        )

    if history is None:
        return versions(cur)

    open_v = history.where(F.col("valid_to").isNull()).select(
        F.col(key).alias("__open_key"), *[F.col(c).alias(f"__open_{c}") for c in check_cols]
    )
    joined = cur.join(open_v, cur[key] == open_v["__open_key"], "left")
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"__open_{c}"))
    has_open = F.col("__open_key").isNotNull()
    changed = joined.where(~has_open | ~same)
    closing = changed.where(has_open).select(F.col(key).alias("__close_key"), F.lit(True).alias("__close"))

    hist = history.join(closing, (history[key] == closing["__close_key"]) & history["valid_to"].isNull(), "left")
    hist = hist.withColumn("valid_to", F.when(F.col("__close"), ts).otherwise(F.col("valid_to"))) \
        .drop("__close_key", "__close")
    return hist.select(*history.columns).unionByName(versions(changed.select(*columns)))


def history_of(history: DataFrame, key: str, value: str) -> DataFrame:
    """One key's versions in time order; the open version (NULL ``valid_to``) is last."""
    return history.where(F.col(key) == value).orderBy(F.col("valid_from").asc(), F.col("valid_to").asc_nulls_last())
