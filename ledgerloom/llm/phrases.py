"""Mining collocations: phrases whose words occur together more often than apart.

Toivonen's method finds the frequent phrases exactly with few passes over the corpus.  A sample
proposes phrases.  One pass over all texts then counts them and their border: phrases that were not
proposed though all their parts were.  Where the border holds a frequent phrase, longer phrases may
have been missed; further passes count those that have become possible, until nothing new is frequent.

What a pass counts is decided inside the tasks by bit fields of fixed size, one for each phrase
length.  Different phrases may share a bit; then some are counted in vain, but none is missed and
every count is that of the phrase itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.files import written
from ledgerloom.llm.frames import pieces
from ledgerloom.llm.tokens import WordHasher, mix

LONGEST = 3
SAMPLE = 0.1  # share of the texts that propose phrases
BITS = 1 << 26  # per phrase length
PARTS = 64  # of each language's phrases, ranked on their own first
_BATCH = 2 << 20  # bytes of text counted at a time
_HELD = 1 << 19  # common phrases a task holds back
_COUNTS = "lang string, words int, phrase string, n long"
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each hash in a field of ``bits``, a power of two."""
    return hashes >> np.uint64(65 - bits.bit_length())


class Possible:
    """The phrases known to be frequent, as a bit field per number of words."""

    def __init__(self, fields: list[np.ndarray]):
        self.fields = fields

    def has(self, length: int, hashes: np.ndarray) -> np.ndarray:
        field = self.fields[length - 1]
        cell = _cells(hashes, len(field) * 8)
        byte = field[(cell >> np.uint64(3)).astype(np.int64)]
        return (byte >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _word_hashes(lang: str, words: pa.Array, hasher: WordHasher) -> np.ndarray:
    """The hash of each word; ``words`` are single, filled words."""
    raw, offsets = _bytes_of(words)
    return mix(hasher.runs(raw, offsets[:-1]) + hasher.runs(*_one(lang))[0])


def _one(text: str) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(f"={text}".encode(), np.uint8), np.zeros(1, np.int64)


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    """The hash of a phrase from those of its words."""
    out = hashes[0]
    for h in hashes[1:]:
        out = mix(out * _NEXT + h)
    return out


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and for each the number of words from it to the end of its piece."""
    parts = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")), "[.,;:!?\n-\r]"))
    lists = pc.split_pattern_regex(parts, "[ \t]+")
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    ends = np.searchsorted(owner, owner, "right") if len(owner) else owner
    return words, ends - np.arange(len(owner))


def _count(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first place, number in order of value, how often) of distinct ``ids``; the second gives every id's number."""
    _, first, number, n = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
    return first, number, n


def _phrases_of(lang: str, texts: pa.Array, now: Possible | None, before: Possible | None, hasher: WordHasher):
    """Arrow rows (lang, words, phrase, n) of one language's ``texts``.

    ``now`` says which phrases are possible, ``before`` what earlier passes took as possible, and so
    counted; without ``now`` all phrases are counted."""
    words, left = _split(texts)
    if not len(words):
        return
    coded = words.dictionary_encode()
    distinct, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    hashes = _word_hashes(lang, distinct, hasher)[ids]
    at = np.arange(len(ids))
    if before is None:
        first, _, n = _count(ids)
        yield _rows(lang, 1, words.take(pa.array(first)), n)
        yield _rows(lang, 0, pa.array([""]), np.array([len(ids)]))
    # For the phrase one word shorter that begins at each of ``at``: its number, its hash, and whether
    # an earlier pass took it as possible.
    part, shorter, earlier = ids, hashes, np.full(len(ids), before is not None)
    for length in range(2, LONGEST + 1):
        # Both phrases one word shorter must be there and possible.
        follows = np.searchsorted(at, at + 1)
        follows[follows == len(at)] = 0
        keep = (left[at] >= length) & (at[follows] == at + 1)
        possible = keep.copy()
        if now is not None:
            ok = now.has(length - 1, shorter)
            possible &= ok & ok[follows]
        if before is not None:
            earlier = earlier & before.has(length - 1, shorter)
        counted = earlier & earlier[follows]
        wanted = possible & ~counted
        pair = part * (part.max(initial=0) + 1) + part[follows]
        places = at[wanted]
        if len(places):
            first, _, n = _count(pair[wanted])
            start = places[first]
            text = pc.binary_join_element_wise(*(words.take(pa.array(start + k)) for k in range(length)), pa.scalar(" ", words.type))
            yield _rows(lang, length, text, n)
        if length < LONGEST:
            at, pair, earlier = at[possible], pair[possible], counted[possible]
            if not len(at):
                return
            part = _count(pair)[1]
            shorter = _joined([hashes[at + k] for k in range(length)])


def _rows(lang: str, length: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    size = len(phrases)
    return pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(size, np.int64))), pa.array(np.full(size, length, np.int32)), phrases.cast(pa.string()), pa.array(n.astype(np.int64))], ["lang", "words", "phrase", "n"])


def _combined(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The rows of ``batches`` summed by phrase."""
    sums = pa.Table.from_batches(batches).group_by(["lang", "words", "phrase"]).aggregate([("n", "sum")])
    return sums.rename_columns(["lang", "words", "phrase", "n"]).combine_chunks().to_batches()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` with the counts above 1 held back and summed, so that common phrases leave a task only
    a few times.  The others, which are most, would gain nothing from it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        common = pc.greater(batch["n"], 1)
        yield batch.filter(pc.invert(common))
        held.append(batch.filter(common))
        if sum(b.num_rows for b in held) > _HELD:
            held = _combined(held)
            if sum(b.num_rows for b in held) > _HELD // 2:
                yield from held
                held = []
    if held:
        yield from _combined(held)


def _counts(texts: DataFrame, now: Possible | None, before: Possible | None) -> DataFrame:
    """(lang, words, phrase, n) over all ``texts`` (lang, text), summed."""
    known = texts.sparkSession.sparkContext.broadcast((now, before))

    def phrases(batches):
        hasher = WordHasher(lower=False)
        for piece in pieces(batches, "text", _BATCH, 1 << 14):
            langs = piece["lang"].dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                mine = piece["text"].filter(pc.equal(langs.indices, number))
                yield from _phrases_of(lang, mine, *known.value, hasher)

    # Tasks have summed what is common; another sum before the shuffle would only fill memory.
    key = ["lang", "words", "phrase"]
    return texts.mapInArrow(lambda batches: _gathered(phrases(batches)), _COUNTS).repartition(*key).groupBy(*key).agg(F.sum("n").alias("n"))


def _fields(phrases: DataFrame, bits: int) -> Possible:
    """The bit fields of ``phrases`` (lang, words, phrase)."""

    def cells(batches):
        hasher = WordHasher(lower=False)
        for batch in batches:
            keys = pc.binary_join_element_wise(batch["lang"], batch["words"].cast(pa.string()), "\n").dictionary_encode()
            for number, key in enumerate(keys.dictionary.to_pylist()):
                lang, _, length = key.rpartition("\n")
                texts = batch["phrase"].filter(pc.equal(keys.indices, number))
                words = _word_hashes(lang, pc.list_flatten(pc.split_pattern(texts, " ")), hasher).reshape(-1, int(length))
                cell = _cells(_joined(list(words.T)), bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), int(length), np.int32)), pa.array(cell.astype(np.int64))], ["words", "cell"])

    found = phrases.select("lang", "words", "phrase").mapInArrow(cells, "words int, cell long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cell").bitwiseAND(63).cast("int"))
    fields = [np.zeros(bits // 64, np.int64) for _ in range(LONGEST - 1)]
    for row in found.groupBy("words", F.shiftright("cell", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        fields[row.words - 1][row.at] = row.bits
    return Possible([f.view(np.uint8) for f in fields])


def frequent_phrases(texts: DataFrame, least: int, bits: int = BITS) -> DataFrame:
    """(lang, words, phrase, n): all phrases of up to ``LONGEST`` words in ``texts`` (lang, text) that occur
    at least ``least`` times, with exact counts, and for 0 words each language's number of words."""
    enough = (F.col("n") >= least) | (F.col("words") == 0)
    sample = texts.filter(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1000)) < SAMPLE * 1000)
    proposed = _counts(sample, None, None).filter(F.col("n") >= max(1, math.ceil(least * SAMPLE / 2)))
    before, now, found = None, _fields(proposed.filter(F.col("words").between(1, LONGEST - 1)), bits), None
    while True:
        new = written(_counts(texts, now, before).filter(enough), "phrases")
        found = new if found is None else found.union(new)
        shorter = _fields(new.filter(F.col("words").between(1, LONGEST - 1)), bits)
        more = Possible([a | b for a, b in zip(now.fields, shorter.fields)])
        if all(np.array_equal(a, b) for a, b in zip(more.fields, now.fields)):
            return found
        before, now = now, more


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, most: int = 2000, share: int = 50, bits: int = BITS) -> DataFrame:
    """The ``most`` best phrases of two and three words per language: (lang, rank, phrase, a, l, r, n, score).

    Words are runs without spaces and tabs; phrases don't cross punctuation or line ends; A-Z count as
    a-z.  ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` the
    number of the language's words.  A phrase is cut where 1,000,000 a*a / (l*r), rounded down, is
    least; this is its score.  Phrases that stand inside a longer candidate at least ``share`` percent
    of the time are left out.  A null language is ``und``; null and empty texts have no phrases."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    found = written(frequent_phrases(texts, least, bits), "frequent-phrases")
    words = F.split("phrase", " ")
    counts = found.filter("words > 0").select("lang", "phrase", "n")

    def piece(start: int | Column, size: int | Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), piece(1, k).alias("left"), piece(k + 1, F.col("words") - k).alias("right")))
    parts = found.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("*", "cut.*").drop("cut")
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    parts = parts.withColumn("top", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", exact["l"] * exact["r"])
    scored = parts.withColumn("score", F.expr("top div below"))
    best = scored.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "words", "phrase", "a", "cut.*")

    longer = found.filter(F.col("words") == LONGEST).select("lang", F.col("n").alias("longer"), F.explode(F.array(piece(1, LONGEST - 1), piece(2, LONGEST - 1))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = best.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))
    # The best of each part of a language come first, so that no task sees all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = alone.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= most)
    totals = found.filter("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language of all ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
