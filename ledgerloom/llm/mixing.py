"""Mixing sources to target weights by pivotal dependent rounding.

A source's target may be more or less than its size, so each document should appear ``target /
size`` times.  The whole part is certain; the fraction is a probability.  Pivotal rounding settles
the fractions two documents at a time: words move at random from one to the other until one of
them is certainly in or out, and the other carries the rest on.  Every document keeps its chance,
and a source's total moves by less than one document.  The pairing runs as a tree: groups of about
``FAN_IN`` documents leave one open document each, which meet in the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import kept

FAN_IN = 256
SIZE_STEPS = (4.0, 1.0, 0.0)  # documents above so many times their source's mean size are settled together
WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, share: float, cap: float) -> DataFrame:
    """``sources`` (no, source_size, weight; one row each) with a column target.

    ``share`` of all words is split by weight; no target exceeds ``cap`` times its source's size, and
    what a source cannot take is shared among the others by weight.  Sources are looked at in the
    order in which they fill up: each is full if its cap is within its part of what earlier ones left."""
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), "no")
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    most = F.col("source_size") * F.lit(float(cap))
    left = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    rated = sources.withColumn("level", left / F.sum("weight").over(onward)).withColumn("full", F.col("level") * F.col("weight") >= most)
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return rated.withColumn("target", F.when(F.col("full"), most).otherwise(level * F.col("weight"))).drop("level", "full")


def _settle(open_one: Column, x: Column, seed: int) -> Column:
    """One pivotal step between the open document of ``open_one`` and document ``x``."""
    words_to_first = F.least((1 - open_one["p"]) * open_one["size"], x["p"] * x["size"])
    words_to_second = F.least(open_one["p"] * open_one["size"], (1 - x["p"]) * x["size"])
    chance = F.pmod(F.xxhash64(F.lit(seed), open_one["key"], x["key"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
    to_first = chance * (words_to_first + words_to_second) < words_to_second
    moved = F.when(to_first, words_to_first).otherwise(-words_to_second)
    first_ends = F.when(to_first, (1 - open_one["p"]) * open_one["size"] <= x["p"] * x["size"]).otherwise(
        open_one["p"] * open_one["size"] <= (1 - x["p"]) * x["size"]
    )

    def choose(m: Column) -> Column:
        first, second, ends, up = m["first"], m["second"], m["ends"], m["up"]
        certain = F.struct(F.when(ends, first["key"]).otherwise(second["key"]).alias("key"), F.when(ends, up).otherwise(~up).alias("taken"))
        still_open = F.struct(
            F.when(ends, second["key"]).otherwise(first["key"]).alias("key"),
            F.when(ends, second["size"]).otherwise(first["size"]).alias("size"),
            F.when(ends, second["p"] - m["moved"] / second["size"]).otherwise(first["p"] + m["moved"] / first["size"]).alias("p"),
        )
        return F.struct(still_open.alias("open"), F.array(certain).alias("certain"))

    pair = F.struct(open_one.alias("first"), x.alias("second"), first_ends.alias("ends"), to_first.alias("up"), moved.alias("moved"))
    return F.transform(F.array(pair), choose)[0]


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """(no, key, taken): ``units`` (source number no, key, size > 0, 0 < p < 1) settled to taken or not."""
    done, level = [], 0
    while True:
        sizes = kept(units.groupBy("no").agg(F.ceil(F.count("*") / FAN_IN).alias("groups")))
        most = sizes.agg(F.max("groups")).first()[0]
        if most is None:
            break
        lists = (
            units.join(sizes, "no")
            .groupBy("no", F.pmod(F.xxhash64("key", F.lit(level + seed)), F.col("groups")).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("key", "size", "p"))).alias("xs"))
        )
        start = F.struct(F.col("xs")[0].alias("open"), F.array().cast("array<struct<key:bigint,taken:boolean>>").alias("certain"))

        def step(acc: Column, x: Column) -> Column:
            settled = F.array(_settle(acc["open"], x, seed + level))
            return F.transform(settled, lambda s: F.struct(s["open"].alias("open"), F.concat(acc["certain"], s["certain"]).alias("certain")))[0]

        folded = kept(lists.select("no", F.aggregate(F.slice("xs", 2, F.size("xs")), start, step).alias("r")))
        done.append(folded.select("no", F.explode("r.certain").alias("c")).select("no", "c.key", "c.taken"))
        units = folded.select("no", "r.open.*")
        if most == 1:
            chance = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 52)) / F.lit(float(1 << 52))
            done.append(units.select("no", "key", (chance < F.col("p")).alias("taken")))
            break
        level += 1
    out = done[0] if done else units.select("no", "key", F.lit(False).alias("taken"))
    for part in done[1:]:
        out = out.union(part)
    return out


def _taken(units: DataFrame, seed: int) -> DataFrame:
    """(no, key, taken) of the units that get one more copy, settled from long to short."""
    stats = kept(units.groupBy("no").agg(F.avg("size").alias("mean"), F.sum("size").alias("words"), F.sum(F.col("p") * F.col("size")).alias("open")))
    above, parts = None, []
    for step in SIZE_STEPS:
        here = F.col("size") > F.col("mean") * step
        here = here if above is None else here & (F.col("size") <= F.col("mean") * above)
        p = F.when(F.col("words") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("open") / F.col("words")))).otherwise(0.0)
        group = kept(units.drop("p").join(stats, "no").filter(here).select("no", "key", "size", p.alias("p")))
        taken = kept(_rounded(group, seed).filter("taken").join(group, ["no", "key"]).select("no", "key", "taken", "size"))
        parts.append(taken.drop("size"))
        used = group.groupBy("no").agg(F.sum("size").alias("seen")).join(taken.groupBy("no").agg(F.sum("size").alias("got")), "no", "left")
        left = F.col("words") - F.coalesce("seen", F.lit(0.0)), F.col("open") - F.coalesce("got", F.lit(0.0))
        stats = kept(stats.join(used, "no", "left").select("no", "mean", left[0].alias("words"), left[1].alias("open")))
        above = step
    return parts[0].union(parts[1]).union(parts[2])


def mix(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, cap: int = 3, seed: int = 7,
) -> DataFrame:
    """(id, source, size, source_size, target, copies): how often the mixture takes each document.

    ``size`` counts words (runs of non-space characters; null and empty texts have none).  Sources
    in code-point order, null last, take ``weights`` in turn.  No document is taken more than
    ``cap`` times (a whole number).  Rows that repeat an id within a source are taken or left
    together; so are rows with a null id.  Texts without words follow their source's whole copies.
    The same rows and seed give the same mixture."""
    sized = kept(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(id_col, F.lit(seed)).alias("key"),
            F.coalesce(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
        )
    )
    turn = (F.col("no") % len(weights) + 1).cast("int")
    sources = (
        sized.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size"))
        .withColumn("no", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    )
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(cap)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    targets = kept(source_targets(sources, share, cap).withColumn("rate", rate))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("name")))
    fraction = (F.col("rate") - F.floor("rate")).alias("p")
    units = rows.filter("size > 0").groupBy("no", "key", fraction).agg(F.sum("size").cast("double").alias("size")).filter("p > 0")
    extra = _taken(kept(units), seed)
    return rows.join(extra, ["no", "key"], "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.floor("rate") + F.coalesce(F.col("taken").cast("int"), F.lit(0))).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """``docs`` as the mixture takes them: documents left out are gone, others appear ``copies`` times."""
    copies = mix(docs, id_col, source_col, text_col, **options).filter("copies > 0").select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), "copies").distinct()
    same = docs[id_col].eqNullSafe(copies["_id"]) & docs[source_col].cast("string").eqNullSafe(copies["_source"])
    return docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all ``documents`` by source: words available, target, and words taken per document."""
    mixture = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixture.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
