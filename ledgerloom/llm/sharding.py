"""Sharding by extendible hashing: shards split on one more hash bit only where they are too large.

The directory maps prefixes of a 64-bit hash to shards.  It starts at the depth at which the
average shard would fit; a prefix whose rows exceed the byte limit is replaced by the two prefixes
one bit longer, until every shard fits.  Rows of the other shards stay where they are, so a table
that grows moves only the rows of shards that overflow."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.files import new_folder, written
from ledgerloom.llm.frames import kept

SHARD_BYTES = 128 << 20
_BITS_AT_ONCE = 8


def _prefix(hash_col: str, depth: int) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - depth) if depth else F.lit(0).cast("long")


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The directory of rows (hash, bytes), as pairs of a depth and a frame (cell, shard_depth).

    A row's shard is found by the first ``depth`` bits of its hash (its cell): the shard is the first
    ``shard_depth`` of them.  Cells that are too large themselves are listed in the next, deeper
    frame.  Rows that agree in all 64 bits cannot be parted; they share a shard of depth 64."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    low = max(0, math.ceil(math.log2(total / limit))) if total > limit else 0
    out, inside = [], sizes
    while True:
        high = min(64, low + _BITS_AT_ONCE)
        cells = kept(inside.groupBy(_prefix("hash", high).alias("cell")).agg(F.sum("bytes").alias("bytes")))
        levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
        node = Window.partitionBy("depth", F.expr(f"shiftrightunsigned(cell, {high} - depth)"))
        fits = F.when((F.sum("bytes").over(node) <= limit) | (F.col("depth") == 64), F.col("depth"))
        # Written to files, the directory has a known size: it is sent to the rows, not the rows to it.
        depths = written(levels.withColumn("fits", fits).groupBy("cell").agg(F.min("fits").alias("shard_depth")), "directory")
        out.append((high, depths.filter("shard_depth IS NOT NULL")))
        large = depths.filter("shard_depth IS NULL").select("cell")
        if high == 64 or large.isEmpty():
            return out
        inside = kept(inside.withColumn("cell", _prefix("hash", high)).join(large, "cell", "left_semi").drop("cell"))
        low = high + 1


def assign_shards(df: DataFrame, key_cols: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """``df`` with columns shard (its hash prefix as text of 0 and 1; empty for a single shard) and shard_bytes.

    ``size`` gives a row's bytes (null: 0).  No shard exceeds ``limit`` unless it holds one row, or rows
    equal in all ``key_cols``.  Null keys hash like any other value.  ``key_cols`` should tell rows
    apart: with a frequent value alone, its rows could not be parted.  Columns of ``df`` that are
    called shard or shard_bytes are replaced."""
    row = F.struct(*(df[c] for c in df.columns)).alias("_row")  # apart from the columns added here, whatever its own are called
    hashed = df.select(row, F.xxhash64(*key_cols).alias("_hash"), F.coalesce(size, F.lit(0)).cast("long").alias("_bytes"))
    sizes = kept(hashed.select(F.col("_hash").alias("hash"), F.col("_bytes").alias("bytes")))
    depth = None
    for i, (bits, cells) in enumerate(directory(sizes, limit)):
        cells = cells.select(F.col("cell").alias(f"_cell{i}"), F.col("shard_depth").alias(f"_depth{i}"))
        hashed = hashed.withColumn(f"_cell{i}", _prefix("_hash", bits)).join(cells, f"_cell{i}", "left")
        depth = F.col(f"_depth{i}") if depth is None else F.coalesce(depth, F.col(f"_depth{i}"))
    shard = F.substring(F.lpad(F.bin("_hash"), 64, "0"), F.lit(1), depth.cast("int"))
    placed = hashed.withColumn("shard", shard)
    totals = placed.groupBy(F.col("shard").alias("_shard")).agg(F.sum("_bytes").alias("shard_bytes"))
    return placed.join(written(totals, "shard-sizes"), F.col("shard") == F.col("_shard")).select(
        *[F.col("_row")[c].alias(c) for c in df.columns if c not in ("shard", "shard_bytes")], "shard", "shard_bytes"
    )


def write_shards(df: DataFrame, path: str, key_cols: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``df`` as Parquet with one folder per shard; returns the written rows with shard and shard_bytes."""
    placed = assign_shards(df, key_cols, size, limit)
    placed = placed.select(*[c for c in placed.columns if c != "shard"], "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
    # A single shard has an empty name, which a folder cannot have.
    return df.sparkSession.read.schema(placed.schema).parquet(path).fillna("", ["shard"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` written whole to shards by the bytes of their texts; returns each one's shard as read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = write_shards(docs, new_folder(spark, "shards"), ["doc_id"], F.octet_length("text"))
    return written.select("doc_id", F.octet_length("text").alias("bytes"), "shard", "shard_bytes")
