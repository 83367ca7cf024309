"""Nearest vectors by inner product with multi-index hashing.

Vectors become short binary codes: a rotation learned on a sample (iterative quantization) turns
them so that their signs keep as much of their direction as possible.  Codes are split into
substrings, each with an index of its own.  Two codes within ``radius`` bits of each other agree
within ``radius / substrings`` bits in at least one substring (pigeonhole), so looking up the near
values of each substring finds every code within the radius.  Those are ranked by their exact inner
product.

The index is cut into blocks by vector id, the queries into blocks too; every pair of blocks is a
task, so no task holds more than one of each."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import kept

SAMPLE = 20_000  # vectors that the rotation and the radius are learned from
FOUND = 0.97  # share of a sampled vector's nearest neighbours that the radius must take in
INDEX_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 13
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _longer(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that the largest inner
    product is the smallest angle."""
    return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))])


def _as_query(x: np.ndarray) -> np.ndarray:
    """Queries get a component of 0, which leaves inner products as they are."""
    return np.column_stack([x, np.zeros(len(x))])


def learn_rotation(x: np.ndarray, rounds: int = 30) -> np.ndarray:
    """A matrix whose products' signs are the codes; its columns are a multiple of 8."""
    bits = max(8, x.shape[1] // 8 * 8)
    _, _, axes = np.linalg.svd(x, full_matrices=False)
    axes = np.resize(axes, (bits, x.shape[1])) if len(axes) < bits else axes[:bits]
    y, turn = x @ axes.T, np.linalg.qr(np.random.default_rng(1).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(y @ turn > 0, 1.0, -1.0).T @ y)
        turn = (u @ v).T
    return axes.T @ turn


def codes_of(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of bytes per vector; each byte is a substring of the code."""
    return np.packbits(x @ rotation > 0, axis=1)


def learn_radius(x: np.ndarray, codes: np.ndarray, query_codes: np.ndarray, k: int) -> int:
    """The Hamming distance that takes in ``FOUND`` of the ``k`` nearest of sampled vectors.  Neighbours
    within a sample are farther apart than in the whole table, so this errs on the wide side."""
    asked = np.arange(min(len(x), 200))
    scores = x[asked] @ x.T
    scores[asked, asked] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :k]
    return int(np.quantile(_POPCOUNT[query_codes[asked][:, None] ^ codes[near]].sum(2), FOUND)) if len(x) > 1 else 8 * codes.shape[1]


class SubstringIndex:
    """For each byte of the codes, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.sizes = [np.bincount(c, minlength=256) for c in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        each, more = divmod(radius, len(code))
        seen = np.zeros(len(self.codes), bool)
        for j, value in enumerate(code):
            # radius = each * parts + more: one of the first more + 1 parts is within each, or another within each - 1
            near = _POPCOUNT[np.arange(256) ^ int(value)] <= each - (j > more)
            seen[self.order[j][np.repeat(near, self.sizes[j])]] = True
        rows = np.flatnonzero(seen)
        return rows[_POPCOUNT[self.codes[rows] ^ code].sum(1) <= radius]


def _best(ids: np.ndarray, x: np.ndarray, query: np.ndarray, own: int, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the largest inner products in double precision, ties to smaller ids."""
    rows = rows[ids[rows] != own]
    rough = x[rows] @ query
    if len(rows) > 2 * k:
        least = np.partition(rough, len(rough) - k)[len(rough) - k]
        rows = rows[rough >= least - 1e-4 * (1 + abs(least))]
    exact = x[rows].astype(np.float64) @ query.astype(np.float64)
    top = np.lexsort((ids[rows], -exact))[:k]
    return ids[rows[top]], exact[top]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows found for each row where ``is_query`` holds.

    Rows with a null id, and vectors that are null, zero or hold null or non-finite components, take
    no part; nor do vectors of another length than most.  Where fewer than ``k`` codes lie within the
    radius in a block, the whole block is ranked.  Rows that repeat an id are candidates for other
    ids only.  Equal scores rank by id."""
    usable = (
        F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.exists(vector_col, lambda v: v != 0)
        & F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    )
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"), is_query.alias("asks")
    )
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("v") == widths.width)
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.aggregate("v", F.lit(0.0), lambda s, v: s + v * v))).first()
    longest = math.sqrt(longest)
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").select("v").limit(SAMPLE).toLocalIterator()], np.float64)
    rotation = learn_rotation(_longer(sample, longest))
    radius = learn_radius(sample, codes_of(_longer(sample, longest), rotation), codes_of(_as_query(sample), rotation), k)
    blocks, query_blocks = math.ceil(total / INDEX_BLOCK), max(1, math.ceil(asking / QUERY_BLOCK))

    def search(key, queries: pa.Table, index: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if queries.num_rows and index.num_rows:
            (ids, x), (query_ids, q) = (
                (t["id"].to_numpy(), np.asarray(t["v"].combine_chunks().flatten(), np.float32).reshape(t.num_rows, -1)) for t in (index, queries)
            )
            table = SubstringIndex(codes_of(_longer(x.astype(np.float64), longest), rotation))
            codes = codes_of(_as_query(q), rotation)
            for own, vector, code in zip(query_ids, q, codes):
                found, scores = _best(ids, x, vector, own, table.within(code, radius), k)
                if len(found) < k:
                    found, scores = _best(ids, x, vector, own, np.arange(len(ids)), k)
                out["query_id"].append(np.full(len(found), own))
                out["id"].append(found)
                out["score"].append(scores)
        return pa.table({n: np.concatenate(c) if c else np.zeros(0, np.float64 if n == "score" else np.int64) for n, c in out.items()})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)).cast("int")
    all_blocks, all_query_blocks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, query_blocks))
    index = rows.select("id", "v", block.alias("block"), all_query_blocks.alias("query_block"))
    queries = rows.filter("asks").select("id", "v", query_block.alias("query_block"), all_blocks.alias("block")).dropDuplicates(["id", "block"])
    found = queries.groupBy("query_block", "block").cogroup(index.groupBy("query_block", "block")).applyInArrow(search, "query_id long, id long, score double")
    ranked = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.id").alias(id_col), F.col("b.score").alias("score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other ``embeddings`` of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
