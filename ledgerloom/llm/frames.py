"""Shared steps of the text operators: bounded batches, fixed-size counts over a whole table, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir

_CHUNK = 1 << 14


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that later steps neither
    compute it again nor depend on the executors that did."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def small_batches(spark: SparkSession) -> None:
    """Have ``spark`` send rows to Python workers in batches of 2 MB, whatever the texts' lengths.

    Each task holds its batch several times over, in the worker and outside the executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces of at most ``rows`` rows and about ``size`` bytes
    of ``column``; a longer single value is a piece of its own.  At the end, memory that Arrow keeps
    for further batches is given back: workers stay alive between stages."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
        ends, at = np.cumsum(lengths), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


def cell_counts(df: DataFrame, cells_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], cells: int) -> np.ndarray:
    """How often each cell number below ``cells`` occurs over all rows of ``df``.

    ``cells_of`` turns batches into arrays of cell numbers.  Tasks send one array of counts each, in
    chunks that are summed by chunk, so what arrives here has ``cells`` numbers at any input size.
    Counts are sent in as few bytes as a task's largest needs."""
    chunk = min(_CHUNK, cells)

    def count(batches):
        total = np.zeros(cells, np.int64)
        for found in cells_of(batches):
            np.add.at(total, found, 1)
        if total.any():
            parts = total.astype(np.min_scalar_type(total.max())).reshape(-1, chunk)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["chunk", "counts"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[number] = totals.get(number, 0) + np.frombuffer(counts, f"u{len(counts) // chunk}").astype(np.int64)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([p.tobytes() for p in totals.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    out = np.zeros((max(1, cells // _CHUNK), chunk), np.int64)
    for row in df.mapInArrow(count, schema).repartition("chunk").coalesce(len(out)).mapInArrow(add, schema).collect():
        out[row.chunk] = np.frombuffer(row.counts, np.int64)
    return out.reshape(-1)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (columns a, b), for every linked node.

    Every round gives each node the smallest label among its neighbours and then the label of that
    label, so long chains halve; it ends when no label changes."""
    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        new = kept(
            labels.join(near, "node")
            .join(hop, "component", "left")
            .select("node", F.least("component", "near", "hop").alias("component"), (F.least("near", "hop") < F.col("component")).alias("moved"))
        )
        labels = new.select("node", "component")
        if new.filter("moved").isEmpty():
            return labels
