"""Near copies by the Jaccard similarity of word shingles, with a grouped prefix join.

Two texts link when they share at least ``percent`` of the union of their distinct shingles.
All texts are compared exactly, with no cap on partners:

1. Shingles stand in one order: the more texts hold one, the later it comes.  Texts that link
   then share a shingle among the first quarter or so of each (the prefix), and enough shingles
   follow the first one they share.
2. Texts with equal sets form one group; only groups are compared.
3. Groups that share a prefix shingle are first compared with one leader per shingle: the group with
   the fewest rarer shingles, that is the least edited one, to which most near copies link.  Groups
   that the links of this step already join need no further comparison, so a large group of
   near copies costs a few comparisons per member.
4. The remaining pairs are filtered by size, by the shingles left after the shared one and by a
   parity bitmap (all exact bounds), then verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.files import written
from ledgerloom.llm.frames import cell_counts, components, kept, pieces
from ledgerloom.llm.tokens import WordHasher, distinct, mix, shingles

CELLS = 1 << 20
LEVELS = 64
LEADER_ROUNDS = 1


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int):
    hasher = WordHasher()
    for piece in pieces(batches, "text"):
        yield piece, *distinct(*shingles(*hasher.words(piece["text"]), words))


def _order_levels(texts: DataFrame, words: int) -> np.ndarray:
    """0 to 63 for every cell, rising with the number of texts that hold its shingles.

    Even a small excess over the usual count makes a shared shingle late among a text's own."""
    counts = cell_counts(texts, lambda batches: (_cells(values) for _, values, _ in _shingle_sets(batches, words)), CELLS)
    usual = np.median(counts)
    return (12 + 4 * np.arcsinh((counts - usual) / np.sqrt(usual + 1))).clip(0, LEVELS - 1).astype(np.uint8)


def _signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: number of shingles, identity of the set, prefix, parity bitmap."""
    levels = _order_levels(texts, words)

    def sign(batches):
        seen: set[int] = set()  # sets of this task: a repeated one needs no second prefix
        for piece, values, offsets in _shingle_sets(batches, words):
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(77)), dtype=np.uint64)])
            sets = mix(np.diff(sums[offsets]) + sizes.astype(np.uint64)).view(np.int64)
            ordered = values[np.argsort((owner * LEVELS + levels[_cells(values)]).astype(np.uint16), kind="stable")]
            prefixes, bitmaps = [], []
            for i, n in enumerate(sizes.tolist()):
                if not n or int(sets[i]) in seen:
                    prefixes.append(None)
                    bitmaps.append(None)
                    continue
                seen.add(int(sets[i]))
                own = ordered[offsets[i] : offsets[i + 1]]
                prefixes.append(own[: n - -(-percent * n // 100) + 1].view(np.int64))
                width = max(64, 1 << (n - 1).bit_length())
                odd = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                bitmaps.append(np.packbits(odd.astype(bool), bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(sizes, pa.int64()), pa.array(sets, mask=sizes == 0), pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["id", "n", "set", "prefix", "bitmap"],
            )

    return texts.mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, n long, set long, prefix array<long>, bitmap binary")


def _near_enough(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that size and parity bitmap do not rule out.

    Each bit that differs between two bitmaps stands for at least one shingle that only one set has,
    and a link allows at most (n1 + n2) * (1 - t) / (1 + t) of those."""

    def differ(batches):
        for batch in batches:
            a, b, an, bn, abits, bbits = (c.to_pylist() for c in batch.columns)
            keep = []
            for n, m, x, y in zip(an, bn, abits, bbits):
                if len(x) > len(y):
                    x, y = y, x
                wide, width = int.from_bytes(y, "little"), 8 * len(x)
                narrow = int.from_bytes(x, "little")
                while wide:
                    narrow ^= wide & ((1 << width) - 1)
                    wide >>= width
                keep.append(narrow.bit_count() * (100 + percent) <= (n + m) * (100 - percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = groups.select(F.col("set").alias("a"), F.col("n").alias("an"), F.col("bitmap").alias("abits"))
    b = groups.select(F.col("set").alias("b"), F.col("n").alias("bn"), F.col("bitmap").alias("bbits"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "an", "bn", "abits", "bbits").mapInArrow(differ, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets link.  Only texts that stand for a set in ``pairs`` send theirs."""
    pairs = kept(pairs)
    members = kept(pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct().join(groups, "set").select("set", "id"))
    asked = cell_counts(
        members.select(F.xxhash64("id").alias("h")),
        lambda batches: ((b["h"].to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(44)).astype(np.int64) for b in batches),
        CELLS,
    ) > 0

    def sets(batches):
        def wanted():
            for batch in batches:
                cells = (batch["h"].to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(44)).astype(np.int64)
                yield batch.filter(pa.array(asked[cells]))

        for piece, values, offsets in _shingle_sets(wanted(), words):
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))], ["id", "shingles"]
            )

    def check(batches):
        for batch in batches:
            x, y = batch["x"], batch["y"]
            keep = []
            for i in range(batch.num_rows):
                p, q = x[i].values.to_numpy(), y[i].values.to_numpy()
                common = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * common >= percent * (len(p) + len(q) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    id_type = texts.schema["id"].dataType.simpleString()
    arrays = texts.withColumn("h", F.xxhash64("id")).mapInArrow(sets, f"id {id_type}, shingles array<long>")
    arrays = members.join(arrays, members["id"].eqNullSafe(arrays["id"])).select("set", "shingles").dropDuplicates(["set"])
    return (
        pairs.join(arrays.select(F.col("set").alias("a"), F.col("shingles").alias("x")), "a")
        .join(arrays.select(F.col("set").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(check, "a long, b long")
    )


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included.  Words are runs
    of non-space characters with A-Z lower-cased; a text with fewer than ``words`` words is one
    shingle.  Null and empty texts have no shingles and link with nothing.  Rows that repeat an id
    each keep their row; ids should tell texts apart.  A null id is never a component's smallest id
    unless it stands alone.  Other columns are ignored."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = kept(_signatures(texts, words, percent))
    groups = kept(
        signed.filter("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.max("bitmap").alias("bitmap"))
    )
    in_shingle = Window.partitionBy("shingle")
    entries = kept(
        signed.select(F.posexplode("prefix").alias("at", "shingle"), "set", F.col("n").cast("int").alias("n"))
        .withColumn("left", F.col("n") - F.col("at"))
        .withColumn("shared", F.min("set").over(in_shingle) != F.max("set").over(in_shingle))
        .filter("shared")
        .select("shingle", "set", "n", "left")
        .distinct()
    )
    # Two sets that link share enough shingles from their first common one on.
    enough_left = F.least("left", "rest") * F.lit(100 + percent).cast("long") >= (F.col("n") + F.col("m")) * F.lit(percent).cast("long")
    pair = [F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")]

    links = tried = None
    labelled = entries.withColumn("component", F.col("set"))
    for attempt in range(LEADER_ROUNDS + 1):
        if attempt < LEADER_ROUNDS:
            rarer = (F.col("n") - F.col("left")).alias("rarer")
            leader = F.min(F.struct(rarer, F.col("set").alias("other"), F.col("n").alias("m"), F.col("left").alias("rest"), F.col("component").alias("theirs")))
            found = labelled.withColumn("leader", leader.over(in_shingle)).select("set", "n", "left", "component", "leader.*")
            found = found.filter((F.col("component") != F.col("theirs")) & enough_left)
        else:
            others = labelled.select("shingle", F.col("set").alias("other"), F.col("n").alias("m"), F.col("left").alias("rest"), F.col("component").alias("theirs"))
            smaller = labelled.filter(F.col("left") * F.lit(100 + percent).cast("long") >= F.col("n") * F.lit(2 * percent).cast("long"))
            ordered = F.struct("n", "set") < F.struct("m", "other")
            found = smaller.join(others, "shingle").filter(ordered & (F.col("component") != F.col("theirs")) & enough_left)
        found = found.select(*pair).distinct()
        if tried is not None:
            found = found.join(tried, ["a", "b"], "left_anti")
        found = kept(found)
        tried = found if tried is None else tried.union(found)
        new = _verified(_near_enough(found, groups, percent), texts, groups, words, percent)
        links = kept(new if links is None else links.union(new))
        joined = components(links)
        component = F.coalesce(F.col("component"), F.col("set")).alias("component")
        if attempt < LEADER_ROUNDS:
            labelled = entries.join(joined.withColumnRenamed("node", "set"), "set", "left").select("shingle", "set", "n", "left", component)
            mixed = F.min("component").over(in_shingle) != F.max("component").over(in_shingle)
            labelled = kept(labelled.withColumn("mixed", mixed).filter("mixed").drop("mixed"))

    classes = groups.join(joined.withColumnRenamed("node", "set"), "set", "left").select("set", "id", component)
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = kept(classes.join(smallest, "component").select("set", "component_id"))
    return signed.join(of_set, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without near copies: of each component the row with the smallest id stays, all columns kept.

    Rows that share that id all stay, and so do rows without an id."""
    copies = near_copies(docs, id_col, text_col, words, percent).filter(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(written(copies, "copies"), id_col, "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all rows of ``documents``."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
