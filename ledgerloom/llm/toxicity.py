"""Toxicity scores from class-conditional Kneser-Ney word models.

One model is learned from toxic texts and one from ordinary texts.  Each gives the probability of a
word after the one before it.  As in Kneser-Ney smoothing, an expression counts by the number of
different words it follows, not by how often it occurs, so copied passages add nothing; a discount is
taken from every count and its mass backed off, from pairs of words to single words and from those to
counts that both models share: those of all documents and the mean of both classes.  The discount grows with the expression's count in
the other class, so rare words, and those of a language that one class has more of, weigh alike in both
models.  A text's evidence is the difference of its
log-likelihoods per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import cell_counts, kept, pieces
from ledgerloom.llm.tokens import WordHasher, distinct, mix

CELLS = 1 << 20
DISCOUNT = 3.0  # taken from an expression's count, once and for each time that the other class has it
TEXTS_PER_CLASS = 20_000  # bound on the labelled texts that the models are learned from
FLAGGED = 0.7


def labelled_sample(docs: DataFrame, labels: DataFrame, class_col: str, per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """(id, text, class): for each of the classes 0 and 1, the labelled texts whose hashed ids come first, ``per_class`` at most.

    ``docs`` has id and text, ``labels`` id and ``class_col``.  The ids sent to every task are at most
    twice ``per_class``."""
    known = labels.select("id", F.col(class_col).alias("class")).filter("id IS NOT NULL")
    order = F.xxhash64("id", F.lit(3)), F.col("id")
    ids = known.filter("class = 0").orderBy(*order).limit(per_class).union(known.filter("class = 1").orderBy(*order).limit(per_class))
    return docs.join(F.broadcast(kept(ids.dropDuplicates(["id"]))), "id")


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _text_counts(texts: DataFrame) -> np.ndarray:
    """Per word cell, the number of ``texts`` that hold the word."""

    def found(batches):
        hasher = WordHasher(signs=False)
        for piece in pieces(batches, "text"):
            words, offsets = hasher.words(piece["text"])
            yield distinct(_cells(words), offsets)[0]

    return cell_counts(texts.select("text"), found, CELLS)


def _contexts(texts: DataFrame) -> DataFrame:
    """(pair, before, word, n0, n1): how many different words precede each pair of words in texts of class 0 and 1.

    A passage copied many times counts once."""

    def triples(batches):
        hasher = WordHasher(signs=False)
        for piece in pieces(batches, "text"):
            words, offsets = hasher.words(piece["text"])
            owner = np.repeat(piece["class"].to_numpy(), np.diff(offsets))
            at = np.arange(len(words))
            at = at[at - np.repeat(offsets[:-1], np.diff(offsets)) > 0]
            front = np.where(np.isin(at - 1, offsets[:-1]), np.uint64(1), words[at - 2])  # 1: the pair begins the text
            cells = _cells(words)
            columns = [owner[at], _pairs(words[at - 1], words[at]).view(np.int64), cells[at - 1], cells[at], front.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["class", "pair", "before", "word", "front"])

    schema = f"class {texts.schema['class'].dataType.simpleString()}, pair long, before long, word long, front long"
    met = texts.select("class", "text").mapInArrow(triples, schema).distinct()
    return met.groupBy("pair", "before", "word").agg(*(F.count_if(F.col("class") == c).cast("double").alias(f"n{c}") for c in (0, 1)))


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second)


@dataclass
class Model:
    """What the likelihoods of the toxic (index 1) and the ordinary (0) model are made of."""

    words: np.ndarray  # per class and word cell: probability without a context
    rest: np.ndarray  # per class and context cell: share of the context's mass that is backed off to ``words``
    pairs: np.ndarray  # hashes of the word pairs with a probability of their own, ascending
    own: np.ndarray  # per class and such pair: that probability
    usual: float  # log-likelihood ratio of a word known from the shared counts alone

    def evidence(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per word, the log-likelihood under the toxic model less that under the ordinary one; 0 for a usual word."""
        cells = _cells(words)
        likely = self.words[:, cells]
        inside = np.ones(len(cells), bool)
        inside[offsets[:-1][offsets[:-1] < len(cells)]] = False
        at = np.flatnonzero(inside)
        likely[:, at] *= self.rest[:, cells[at - 1]]
        if len(self.pairs):
            pair = _pairs(words[at - 1], words[at])
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[place] == pair
            likely[:, at[known]] += self.own[:, place[known]]
        return np.log(likely[1]) - np.log(likely[0]) - self.usual


def _own(count, other, most):
    """What is left of an expression's count in a class after the discount; ``other`` is its count in the other class."""
    return most(count - DISCOUNT * (1 + other), 0.0)


def learn(known: DataFrame, texts: DataFrame) -> Model | None:
    """The two models of the labelled texts ``known`` (class, text), backed by counts over all ``texts``; None without both classes."""
    counts = kept(_contexts(known))
    totals = counts.agg(F.sum("n0"), F.sum("n1")).first()
    if not all(totals):
        return None
    # The larger class counts as if it were as small as the other, so that discounts weigh alike in both.
    size = min(totals)
    counts = counts.select("pair", "before", "word", *((F.col(f"n{c}") * (size / totals[c])).alias(f"n{c}") for c in (0, 1)))
    shared = _text_counts(texts) + 0.1
    shared /= shared.sum()
    words, rest, scale = np.zeros((2, CELLS)), np.ones((2, CELLS), np.float32), [0.0, 0.0]
    by_word = counts.groupBy("word").agg(*(F.count_if(F.col(f"n{c}") > 0).cast("double").alias(f"n{c}") for c in (0, 1))).toPandas()
    followed = by_word[["n0", "n1"]].sum()
    size = followed.min()
    by_word[["n0", "n1"]] *= size / followed
    both = shared * size
    both[by_word["word"]] += (by_word["n0"] + by_word["n1"]) / 2
    for c in (0, 1):
        words[c] = both
        words[c, by_word["word"]] += _own(by_word[f"n{c}"], by_word[f"n{1 - c}"], np.maximum)
        scale[c] = 1 / words[c].sum()
        words[c] *= scale[c]
    own = counts.select("*", *(_own(F.col(f"n{c}"), F.col(f"n{1 - c}"), lambda x, y: F.greatest(x, F.lit(y))).alias(f"own{c}") for c in (0, 1)))
    own = own.withColumn("both", (F.col("n0") + F.col("n1")) / 2).withColumn("listed", F.when(F.col("own0") + F.col("own1") > 0, F.col("both")).otherwise(0.0))
    contexts = own.groupBy("before").agg(*(F.sum(c).alias(f"{c}_all") for c in ("own0", "own1", "both", "listed"))).filter("listed_all > 0")
    pairs = own.filter("listed > 0").join(contexts, "before").toPandas()
    contexts = contexts.toPandas()
    pairs = pairs.assign(pair=pairs["pair"].to_numpy(np.int64).view(np.uint64)).sort_values("pair")
    table = np.zeros((2, len(pairs)), np.float32)
    for c in (0, 1):
        unlisted = (contexts["both_all"] - contexts["listed_all"]).clip(lower=0.1)
        rest[c, contexts["before"]] = unlisted / (contexts[f"own{c}_all"] + contexts["both_all"])
        table[c] = (pairs[f"own{c}"] + pairs["both"]) / (pairs[f"own{c}_all"] + pairs["both_all"])
    return Model(words.astype(np.float32), rest, pairs["pair"].to_numpy(), table, float(np.log(scale[1] / scale[0])))


def _per_word(texts: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """``keep`` columns and evidence: each whole text's evidence per word; 0 without words or model."""
    if model is None:
        return texts.select(*keep, F.lit(0.0).alias("evidence"))
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        hasher = WordHasher(signs=False)
        for piece in pieces(batches, "text"):
            words, offsets = hasher.words(piece["text"])
            total = np.concatenate([[0.0], np.cumsum(sent.value.evidence(words, offsets), dtype=np.float64)])
            mean = np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in keep), pa.array(mean)], [*keep, "evidence"])

    types = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.select(*keep, "text").mapInArrow(score, f"{types}, evidence double")


def cut_between(low: np.ndarray, high: np.ndarray) -> float:
    """The value that best parts two samples: the middle of the range with the smallest sum of error shares."""
    points = np.unique(np.concatenate([low, high]))
    if not len(low) or not len(high):
        return float(points.mean()) if len(points) else 0.0
    errors = np.searchsorted(np.sort(high), points, "left") / len(high) + 1 - np.searchsorted(np.sort(low), points, "left") / len(low)
    best = int(np.argmin(errors))
    return float(points[best] + points[max(best - 1, 0)]) / 2


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``; ``score`` from 0 to 1, ``predicted`` 1 from ``FLAGGED`` on.

    The models use at most ``TEXTS_PER_CLASS`` texts of either label; a quarter of those is kept apart
    to place the score ``FLAGGED`` where the classes part best.  Null and empty texts hold no evidence.
    Without labels of both classes no text is flagged.  Rows that repeat an id each get their score."""
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    known = labelled_sample(texts, labels.withColumnRenamed(id_col, "id"), label_col)
    known = kept(known.withColumn("apart", F.pmod(F.xxhash64("id", F.lit(11)), F.lit(4)) == 0))
    model = learn(known.filter("NOT apart"), texts)
    trial = _per_word(known.filter("apart"), model, ["class"]).toPandas()
    cut = max(1e-4, cut_between(trial.evidence[trial["class"] == 0].to_numpy(), trial.evidence[trial["class"] == 1].to_numpy()))
    odds = (F.col("evidence") / cut - 1) * 2 + float(np.log(FLAGGED / (1 - FLAGGED)))
    scored = _per_word(texts, model, ["id"]).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= FLAGGED).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from two thirds of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    scores = toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
