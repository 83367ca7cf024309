"""Choosing training text by importance resampling.

Two generative models of hashed words and word pairs describe good text and the whole corpus.  The
logarithm of their ratio, per word and pair, is a text's importance weight: it falls where a text
uses what good texts avoid.  The best texts are then sampled without replacement: each weight gets
Gumbel noise, and the largest sums stay."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.files import written
from ledgerloom.llm.frames import cell_counts, kept, pieces
from ledgerloom.llm.tokens import WordHasher, shingles
from ledgerloom.llm.toxicity import cut_between, labelled_sample

CELLS = 1 << 20
TEXTS_PER_CLASS = 20_000  # bound on the labelled texts that describe good and bad text
PRIOR = 16.0  # counts per cell that the good text's model takes from the whole corpus
TEXT_LENGTH = 1000.0  # words for which weights are summed, whatever a text's length


def _grams(batches):
    """Pieces with the cells of their words and word pairs, and the text each belongs to."""
    hasher = WordHasher(lower=False)
    for piece in pieces(batches, "text"):
        words, offsets = hasher.words(piece["text"])
        pairs, pair_offsets = shingles(words, offsets, 2)
        owner = [np.repeat(np.arange(len(o) - 1), np.diff(o)) for o in (offsets, pair_offsets)]
        yield piece, (np.concatenate([words, pairs]) >> np.uint64(44)).astype(np.int64), np.concatenate(owner)


def _counts(texts: DataFrame) -> np.ndarray:
    return cell_counts(texts.select("text"), lambda batches: (cells for _, cells, _ in _grams(batches)), CELLS)


def importance(texts: DataFrame, good: DataFrame, keep: list[str], corpus: np.ndarray) -> DataFrame:
    """``keep`` columns and weight: the mean log-ratio of ``good`` text's model to the corpus's; 0 without words."""
    usual = (corpus + 1) / (corpus.sum() + CELLS)
    counts = _counts(good)
    ratio = np.log((counts + PRIOR * CELLS * usual) / (counts.sum() + PRIOR * CELLS) / usual).astype(np.float32)
    ratios = texts.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches):
        for piece, cells, owner in _grams(batches):
            size = piece.num_rows
            mean = np.bincount(owner, ratios.value[cells], size) / np.maximum(np.bincount(owner, minlength=size), 1)
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in keep), pa.array(mean)], [*keep, "weight"])

    types = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.select(*keep, "text").mapInArrow(weigh, f"{types}, weight double")


def kth_largest(df: DataFrame, value: str, k: int) -> float:
    """The ``k``-th largest finite ``value`` of ``df``, found by counting in ever finer bins."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = (high - low) / 1024
        if low + width == low:
            break
        bins = df.filter(F.col(value).between(low, high)).groupBy(F.least(F.lit(1023), F.floor((F.col(value) - low) / width)).alias("bin"))
        for row in sorted(bins.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect(), reverse=True):
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n
    return high


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 5) -> DataFrame:
    """(id, weight, kept) for every row of ``docs``.

    The number sampled is the number of texts above the weight that best parts labelled good (1) and
    bad (0) texts, so the noise decides only among texts near it.  At most ``TEXTS_PER_CLASS``
    labelled texts of each kind are used; half of them describe good text, half place that weight.
    Texts without words weigh 0.  Without labels of both kinds every text is kept.  Rows that repeat
    an id and text are kept or left together."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labelled_sample(texts, labels.withColumnRenamed(id_col, "id"), label_col, TEXTS_PER_CLASS)
    known = kept(known.withColumn("apart", F.pmod(F.xxhash64("id", F.lit(11)), F.lit(2)) == 0))
    good, corpus = known.filter("class = 1 AND NOT apart"), _counts(texts)
    trial = importance(known.filter("apart"), good, ["class"], corpus).toPandas()
    bad_weights, good_weights = (trial.weight[trial["class"] == c].to_numpy() for c in (0, 1))
    cut = cut_between(bad_weights, good_weights) if len(bad_weights) and len(good_weights) else -np.inf
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy: Column = F.col("weight") * TEXT_LENGTH - F.log(-F.log(uniform))
    weighed = kept(importance(texts, good, ["id"], corpus).withColumn("noisy", noisy))
    size = weighed.filter(F.col("weight") >= float(cut)).count()
    least = kth_largest(weighed, "noisy", size) if size else np.inf
    return weighed.select(F.col("id").alias(id_col), "weight", (F.col("noisy") >= float(least)).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows that resampling leaves out; a null id is never left out."""
    rejected = resample(docs, labels, id_col, **options).filter(~F.col("kept")).select(id_col).distinct()
    return docs.join(written(rejected, "rejected"), id_col, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of all ``documents`` and whether the sample of good text keeps them."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return resample(docs, labels.select("doc_id", "quality"))
