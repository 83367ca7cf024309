"""I-Match fingerprints: what a text's telling terms say, whatever its order, case and common words.

Terms that too many or too few documents share are left out: they say little, or are typing errors.
What remains, the lexicon, is drawn at random into subsets.  For each subset the distinct terms of a
text are sorted and hashed together.  An edit changes the hashes of only those subsets that hold one
of its terms, so two texts are as alike as the share of hashes that they have in common.

Subsets come in levels of ``SLOTS``; each level holds a quarter of the lexicon of the one before.  Of a
long text the coarse levels hold so many terms that any edit changes them all, while the fine ones
still tell how much it changed; of a short text only the coarse levels hold anything.

Everything here is built from DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 1 << 20  # hashed terms share so many document counts and places in the lexicon
BAND = (0.4, 0.95)  # inverse document frequencies that stay, where 0 is every document and 1 a single one
SLOTS, LEVELS = 32, 4
DIGITS = 4  # hexadecimal digits per hash; all zero: the text has no term of that subset
BLOCK_BYTES = 4 << 20  # text in a group of neighbouring documents, as long as MOST_BLOCKS are enough
MOST_BLOCKS = 1 << 17


def _constant(numbers: list[int]) -> Column:
    """An array literal that the optimiser folds once, whatever its length."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def term_hashes(text: Column) -> Column:
    """The distinct terms (runs of letters and digits, in lower case) of ``text`` as 64-bit hashes."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> list[int]:
    """The terms whose inverse document frequency lies in ``band``, as bits of 64-bit numbers, one bit per cell.

    Document counts are kept per cell of hashed terms, over all rows, so their number is bounded.  With
    N documents, a term in d of them has the frequency 1 - log(d) / log(N)."""
    cells = docs.select(F.explode(term_hashes(F.col(text_col))).alias("term")).select(F.col("term").bitwiseAND(CELLS - 1).alias("cell"))
    size = max(docs.count(), 2)
    most, least = size ** (1 - band[0]), size ** (1 - band[1])
    used = cells.groupBy("cell").count().filter(F.col("count").between(least, most))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cell").bitwiseAND(63).cast("int"))
    words = [0] * (CELLS // 64)
    for row in used.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        words[row.word] = row.bits
    return words


def with_fingerprint(docs: DataFrame, text_col: str, out: str, terms: list[int]) -> DataFrame:
    """``docs`` with the column ``out``: ``LEVELS`` times ``SLOTS`` hashes as one hexadecimal string.

    A text without terms of the lexicon is described by all its terms; one without any terms, null
    and empty texts included, by itself.  Equal texts have equal fingerprints."""
    known, every, kept = _constant(terms), f"{out}_terms", f"{out}_level"

    def in_lexicon(h: Column) -> Column:
        cell = h.bitwiseAND(CELLS - 1)
        return F.call_function("getbit", F.get(known, F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(63).cast("int")) == 1

    def or_else(first: Column, second: Column) -> Column:
        return F.when(F.size(first) > 0, first).otherwise(second)

    def digest(hashes: Column) -> Column:
        value = F.pmod(F.xxhash64(hashes), F.lit(16**DIGITS - 1)) + 1
        return F.when(F.size(hashes) == 0, "0" * DIGITS).otherwise(F.lpad(F.lower(F.hex(value)), DIGITS, "0"))

    def part(hashes: Column, bit: int, size: int) -> Column:
        return F.shiftrightunsigned(hashes, bit).bitwiseAND(size - 1)

    def parted(hashes: Column, bit: int, ways: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(ways - 1)), lambda way: F.filter(hashes, lambda h: part(h, bit, ways) == way))

    itself = F.array(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    df = docs.withColumn(every, term_hashes(F.col(text_col))).withColumn(kept, F.filter(every, in_lexicon))
    df = df.withColumn(kept, F.sort_array(or_else(F.col(kept), or_else(F.col(every), itself))))
    levels = []
    for level in range(LEVELS):
        if level:
            bit = 24 + 2 * level  # bits 0 to 19 are the cell, 20 to 25 the subset
            df = df.withColumn(kept, F.filter(kept, lambda h: part(h, bit, 4) == 0))
        subsets = F.flatten(F.transform(parted(F.col(kept), 20, SLOTS // 8), lambda some: parted(some, 23, 8)))  # in two steps, which is faster
        levels.append(f"{out}_{level}")
        df = df.withColumn(levels[-1], F.array_join(F.transform(subsets, digest), ""))
    return df.withColumn(out, F.concat(*levels)).drop(every, kept, *levels)


def likeness(first: Column, second: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among those that are filled.

    Of a level that is more than three quarters full any edit changes most hashes, so only the finer
    ones count, and the finest always."""
    def compared(slot: Column) -> Column:
        """0: the subset is empty for both; 1: the hashes differ; 2: they are equal."""
        a, b = (F.substring(side, slot * DIGITS + 1, F.lit(DIGITS)) for side in (first, second))
        return F.when(a != b, 1).when(a == "0" * DIGITS, 0).otherwise(2)

    def share(slots: Column) -> Column:
        same = filled = F.lit(0)
        for level in range(LEVELS):
            here = F.slice(slots, level * SLOTS + 1, SLOTS)
            size = F.size(F.filter(here, lambda c: c > 0))
            telling = F.lit(True) if level == LEVELS - 1 else size <= SLOTS * 3 // 4
            filled += F.when(telling, size).otherwise(0)
            same += F.when(telling, F.size(F.filter(here, lambda c: c == 2))).otherwise(0)
        return F.when(filled > 0, same / filled).otherwise(0.0)

    slots = F.transform(F.sequence(F.lit(0), F.lit(LEVELS * SLOTS - 1)), compared)
    return F.when(first == second, 1.0).otherwise(F.get(F.transform(F.array(slots), share), 0))


def with_next(docs: DataFrame, id_col: str, columns: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``next_`` + column for each of ``columns``: the values of the row with the next smaller id.

    After the smallest id comes the largest.  Ids are integers; null ones come last, rows that repeat
    an id stand in the order of their values.  Rows move once, into blocks of neighbouring ids of about
    ``BLOCK_BYTES``; each block's largest id is also sent to the block after it."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = min(size // BLOCK_BYTES + 1, MOST_BLOCKS)
    ids = docs.select(F.col(id_col).cast("long").alias("id")).filter("id IS NOT NULL")
    tops = sorted(r.top for r in ids.repartitionByRange(blocks, "id").groupBy(F.spark_partition_id()).agg(F.max("id").alias("top")).collect()) or [0]
    bounds, key = _constant(tops), F.col(id_col).cast("long")

    def halve(at: Column, step: Column) -> Column:
        return F.when(F.coalesce(F.get(bounds, (at + step - 1).cast("int")) < key, F.lit(False)), at + step).otherwise(at)

    steps = F.array(*(F.lit(1 << k).cast("long") for k in reversed(range(len(tops).bit_length()))))
    block = F.least(F.aggregate(steps, F.lit(0).cast("long"), halve), F.lit(len(tops) - 1))
    placed = docs.select("*", block.alias("_block")).select("*", (F.coalesce(key == F.get(bounds, F.col("_block").cast("int")), F.lit(len(tops) == 1))).alias("_top"))
    visits = F.when(F.col("_top"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    sent = placed.select("*", F.explode(visits).alias("_guest"))
    sent = sent.withColumn("_block", F.when(F.col("_guest"), (F.col("_block") + 1) % len(tops)).otherwise(F.col("_block"))).drop("_top")
    order = Window.partitionBy("_block").orderBy("_guest", key.desc_nulls_last(), *columns)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return sent.select("*", *following).filter("NOT _guest").drop("_block", "_guest")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited ones, whose last third gives way to the start of the next text.

    This shows how fingerprints bear heavy edits: ``near_edited`` compares a text with its edited
    form, ``near_next`` with the next text, in descending order of ids.  A null text is an empty one."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    terms = lexicon(texts)
    pairs = with_next(with_fingerprint(texts, "text", "fingerprint", terms), "id", ["text", "fingerprint"])
    size = F.char_length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_fingerprint(pairs.select("id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")), "edited", "edited_fingerprint", terms)
    return rows.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``, and how alike they stay after an edit."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
