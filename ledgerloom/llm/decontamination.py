"""Finding benchmark items inside training text: rare n-gram seeds, then local alignment.

Every run of ``SEED_WORDS`` words of an item is a seed.  Texts that contain one of its rare seeds are
aligned with the item by Smith-Waterman over words, which also scores copies with words replaced,
added or left out.  Seeds that are far more frequent in the corpus than the item's others (common
phrases) lead to many texts; of those, the ones that hold enough of the item's words are aligned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerloom.llm.files import written
from ledgerloom.llm.frames import kept, pieces
from ledgerloom.llm.tokens import WordHasher, distinct, shingles

SEED_WORDS = 4
FILTER_BITS = 1 << 24
COMMON = 8  # a seed this many times as frequent as the item's median seed is a common phrase
BLOCK_BYTES = 8 << 20  # text of benchmark items that is sent to the tasks at a time
MATCH, MISMATCH, GAP = 2, -1, -1
SIMILAR = 0.6  # share of the item's best possible score from which a text counts as containing it


def _seeds(texts: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """(id, seed): the distinct seeds of every text; with ``only``, those whose bit is set in that filter."""
    bits = None if only is None else texts.sparkSession.sparkContext.broadcast(only)

    def find(batches):
        hasher = WordHasher(signs=False)
        for piece in pieces(batches, "text"):
            found, offsets = shingles(*hasher.words(piece["text"]), SEED_WORDS)
            owner = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
            if bits is not None:
                cell = found >> np.uint64(40)
                keep = (bits.value[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
                found, owner = found[keep], owner[keep]
            found, offsets = distinct(found, np.searchsorted(owner, np.arange(piece.num_rows + 1)))
            owner = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([piece["id"].take(pa.array(owner)), pa.array(found.view(np.int64))], ["id", "seed"])

    return texts.select("id", "text").mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, seed long")


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bit per possible leading part of a seed: ``FILTER_BITS`` bits, however many seeds there are."""
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    byte = F.shiftrightunsigned("seed", 43).alias("byte")
    bit = F.pow(F.lit(2), F.shiftrightunsigned("seed", 40) % 8).cast("int")
    found = seeds.groupBy(byte).agg(F.bit_or(bit).alias("bits")).toArrow()
    out[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return out


def _score_rows(text: np.ndarray, item: np.ndarray) -> Iterator[np.ndarray]:
    """The rows of the alignment table, one per item word; a run of skipped text words is resolved by a running maximum."""
    slope = -GAP * np.arange(len(text) + 1)
    score = np.zeros(len(text) + 1, np.int64)
    yield score
    for word in item:
        new = np.maximum(score + GAP, 0)
        new[1:] = np.maximum(new[1:], score[:-1] + np.where(text == word, MATCH, MISMATCH))
        score = np.maximum.accumulate(new + slope) - slope
        yield score


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: (score, first and last word of ``text``, the last one excluded).

    The whole text is scored with two rows at a time.  Where the passage begins is then read from the
    words before its end alone: gaps must not outweigh matches, so it has under three words per item word."""
    best = end = last = 0
    for number, score in enumerate(_score_rows(text, item)):
        if score.max() > best:
            best, end, last = int(score.max()), int(score.argmax()), number
    if not best:
        return 0, 0, 0
    before = max(0, end - 3 * len(item))
    text = text[before:end]
    rows = list(_score_rows(text, item[:last]))
    row, start = last, len(text)
    while row and start and rows[row][start]:
        here = rows[row][start]
        if here == rows[row - 1][start - 1] + (MATCH if text[start - 1] == item[row - 1] else MISMATCH):
            row, start = row - 1, start - 1
        elif here == rows[row - 1][start] + GAP:
            row -= 1
        else:
            start -= 1
    return best, before + start, end


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Lists of (item, text, seeds) with about ``BLOCK_BYTES`` of text each, however large ``items`` is."""
    block, size = [], 0
    for row in items.select("item", "text", "seeds").toLocalIterator():
        block.append(tuple(row))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _sharing_common(texts: DataFrame, items: DataFrame, similar: float) -> DataFrame | None:
    """(id, item): texts that share one of the common ``seeds`` of an item and hold enough of its words.

    An alignment that scores ``similar`` matches at least that share of the item's words, so nothing is
    lost.  Texts stay where they are; the items come to them in blocks.  None without items."""
    out, item_type = None, items.schema["item"].dataType
    sent_type = "long" if isinstance(item_type, IntegralType) else item_type.simpleString()  # Python has one kind of integer
    for block in _blocks(items):
        words, offsets = WordHasher(signs=False).words(pa.array([text for _, text, _ in block], pa.string()))
        known, places = np.unique(words, return_inverse=True)
        owner = np.repeat(np.arange(len(block)), [len(seeds) for _, _, seeds in block])
        seeds = np.array([seed for _, _, seeds in block for seed in seeds], np.int64).view(np.uint64)
        order = np.argsort(seeds, kind="stable")
        sent = texts.sparkSession.sparkContext.broadcast(
            (known, np.split(places, offsets[1:-1]), seeds[order], owner[order], [item for item, _, _ in block]))

        def find(batches, sent=sent):
            known, item_words, seeds, owner, names = sent.value
            hasher = WordHasher(signs=False)
            for piece in pieces(batches, "text"):
                words, offsets = hasher.words(piece["text"])
                found, starts = shingles(words, offsets, SEED_WORDS)
                low, high = np.searchsorted(seeds, found, "left"), np.searchsorted(seeds, found, "right")
                at = np.flatnonzero(high > low)
                texts_at, pairs = np.searchsorted(starts, at, "right") - 1, []
                for i in np.unique(texts_at):
                    ranges = np.unique(np.stack([low[at[texts_at == i]], high[at[texts_at == i]]]), axis=1)
                    held = np.isin(known, words[offsets[i] : offsets[i + 1]])
                    for item in np.unique(np.concatenate([owner[a:b] for a, b in ranges.T])):
                        if held[item_words[item]].sum() >= similar * len(item_words[item]) - 1e-9:
                            pairs.append((i, names[item]))
                if pairs:
                    rows, found_items = zip(*pairs)
                    yield pa.RecordBatch.from_arrays(
                        [piece["id"].take(pa.array(rows, pa.int64())), pa.array(found_items)], ["id", "item"])

        types = f"id {texts.schema['id'].dataType.simpleString()}, item {sent_type}"
        found = texts.select("id", "text").mapInArrow(find, types).withColumn("item", F.col("item").cast(item_type))
        new = written(found, "common-seeds")
        sent.unpersist()
        out = new if out is None else out.union(new)
    return out


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", similar: float = SIMILAR
) -> DataFrame:
    """(id, item, similarity, first_word, last_word): texts that contain a benchmark item, and where.

    ``similarity`` is the alignment score over that of an exact copy.  Letters count without case,
    ASCII punctuation parts words.  A text is compared with every item of which it holds a run of
    ``SEED_WORDS`` words, however common that is.  Items shorter than a seed match where a whole text equals them.
    Null and empty texts and items match nothing.  Ids should tell texts and items apart; null ids
    take no part.  Each text is sent once per item it may contain, so one text or item in very many
    pairs is spread over tasks."""
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).filter("id IS NOT NULL")
    items = kept(benchmark.select(F.col(item_col).alias("id"), F.lower("text").alias("text")).filter("id IS NOT NULL").dropDuplicates(["id"]))
    seeds = kept(_seeds(items).withColumnRenamed("id", "item"))
    hits = kept(_seeds(texts, _filter_of(seeds)).join(seeds.select("seed").distinct(), "seed"))
    usual = Window.partitionBy("item")
    counted = kept(
        seeds.join(hits.groupBy("seed").count(), "seed")
        .withColumn("rare", F.col("count") <= F.percentile("count", F.lit(0.5)).over(usual) * COMMON)
        .select("item", "seed", "rare")
    )
    pairs = hits.join(counted.filter("rare"), "seed").select("id", "item")
    phrases = counted.filter("NOT rare").groupBy("item").agg(F.collect_list("seed").alias("seeds"))
    through_phrases = _sharing_common(texts, items.withColumnRenamed("id", "item").join(phrases, "item"), similar)
    # Written to files, the pairs have a known size: few enough are sent to the texts, not the texts to them.
    pairs = written((pairs if through_phrases is None else pairs.union(through_phrases)).distinct(), "pairs")
    item_texts = items.select(F.col("id").alias("item"), F.col("text").alias("item_text"))

    def compare(batches):
        hasher = WordHasher(signs=False)
        for piece in pieces(batches, "text"):
            words, offsets = hasher.words(piece["text"])
            item_words, item_offsets = hasher.words(piece["item_text"])
            rows = []
            for i in range(piece.num_rows):
                item = item_words[item_offsets[i] : item_offsets[i + 1]]
                score, first, last = align(words[offsets[i] : offsets[i + 1]], item)
                rows.append((score / (MATCH * max(len(item), 1)), first, last))
            likeness, first, last = zip(*rows)
            out = [piece["id"], piece["item"], pa.array(likeness, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())]
            yield pa.RecordBatch.from_arrays(out, ["id", "item", "similarity", "first_word", "last_word"])

    types = [texts.schema["id"].dataType.simpleString(), items.schema["id"].dataType.simpleString()]
    schema = f"id {types[0]}, item {types[1]}, similarity double, first_word long, last_word long"
    found = texts.join(pairs, "id").join(item_texts, "item").select("id", "item", "text", "item_text").mapInArrow(compare, schema)
    return found.filter(F.col("similarity") >= similar).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity", "first_word", "last_word"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the texts that contain a benchmark item."""
    return docs.join(written(contaminated(docs, benchmark, id_col, **options).select(id_col).distinct(), "leaks"), id_col, "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` that contain an item of ``benchmark``, with the item and the passage."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
