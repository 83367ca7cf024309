"""A Merkle manifest of a table: one hash vouches for every row, and a short path proves each.

Rows become leaves, ordered within their group; every ``FAN_OUT`` neighbours are hashed to a node,
level by level, until one node, the subroot, stands for the group.  The subroots are hashed to the root
in the same way.  The levels are stored as rows that name their parent, so a recursive query can
climb from any leaf to the root: it collects the siblings on the way, which are the row's proof, and
folds the hash of a row as it is found today into the hash the root would have to be."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.files import new_folder, written

FAN_OUT = 8
LEAVES_PER_TASK = 1 << 18
TOP = ""  # the tree that joins the groups' subroots; a group's own tree is named "-" for null, else "=" and the group

# One row climbs for each run of neighbouring leaves: they share all siblings above them.  ``hashes``
# holds what each leaf folds to so far, ``proof`` the siblings from the level above the leaves on.
CLIMB = """
WITH RECURSIVE climb (run, parent, place, hashes, proof) AS (
    SELECT run, parent, place, hashes, CAST('' AS BINARY) FROM {runs}
    UNION ALL
    SELECT c.run, n.parent, n.place,
           transform(c.hashes, h -> unhex(sha2(lower(hex(concat(
               substring(n.children, 1, c.place * 32), h, substring(n.children, c.place * 32 + 33)))), 256))),
           concat(c.proof, substring(n.children, 1, c.place * 32), substring(n.children, c.place * 32 + 33))
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT run, hashes, proof FROM climb WHERE parent IS NULL
"""


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over all values in order: each its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, ...) with ``no``, each one's place in its tree by ``order``, nulls first, from 0, and the tree's ``size``.

    Leaves are range-partitioned, so a tree may span many tasks; the counts of the (partition, tree)
    pairs before a leaf's own are then added to its place in the partition."""
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    tasks = leaves.count() // LEAVES_PER_TASK + 1
    sorted_leaves = leaves.repartitionByRange(tasks, *by).sortWithinPartitions(*by)
    rows = written(sorted_leaves.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    pair = ["tree", F.shiftright("at", 33).alias("task")]
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*pair).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    size = F.sum("n").over(Window.partitionBy("tree")).alias("size")
    parts = written(parts.select("tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"), size), "merkle-parts")
    return rows.withColumn("task", F.shiftright("at", 33)).join(parts, ["tree", "task"]).withColumn("no", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _node(level: Column, no: Column) -> Column:
    return F.concat(level.cast("string"), F.lit("."), no.cast("string"), F.lit("."), F.col("tree"))


def _build(leaves: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write the nodes above ``leaves`` (tree, no, size, digest) to ``folder``, one sub-folder per level.

    Returns the top of every tree (tree, levels, digest) and the number of levels.  No step gathers a
    tree: each run of neighbours is a group of its own."""
    tops, level = [], 0
    while True:
        tops.append(leaves.filter("size = 1").select("tree", F.lit(level).alias("levels"), "digest"))
        many = leaves.filter("size > 1")
        if many.isEmpty():
            return written(_union(tops), "merkle-tops"), level
        level += 1
        runs = many.groupBy("tree", F.floor(F.col("no") / FAN_OUT).alias("no")).agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("no", "digest"))).alias("xs"))
        text = F.array_join(F.transform("xs", lambda x: x["digest"]), "")
        runs.select("tree", "no", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.sha2(text, 256).alias("digest"), F.unhex(text).alias("children")).write.parquet(f"{folder}/level={level}")
        leaves = leaves.sparkSession.read.parquet(f"{folder}/level={level}")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def _linked(level: Column, places: DataFrame) -> DataFrame:
    """Columns parent and place for nodes of ``places`` (tree, no, levels, top_no, lone) at ``level``."""
    is_top = level == F.col("levels")
    top_parent = F.when(~F.col("lone"), F.concat(F.lit("1."), F.floor(F.col("top_no") / FAN_OUT).cast("string"), F.lit("."), F.lit(TOP)))
    parent = F.when(is_top, top_parent).otherwise(_node(level + 1, F.floor(F.col("no") / FAN_OUT)))
    place = F.when(is_top, F.col("top_no")).otherwise(F.col("no")) % FAN_OUT
    return places.withColumn("parent", parent).withColumn("place", place.cast("int"))


def prove(docs: DataFrame, columns: Sequence[str], id_col: str, group_col: str, found: Mapping[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and climb it for every row.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified).  ``columns`` are hashed;
    groups are the values of ``group_col``, rows in them stand by id.  ``found`` gives columns as a
    later copy of the table holds them; ``folded_root`` is the root that this copy's row leads to with
    the siblings of the manifest, and ``verified`` says whether it is the manifest's root.
    ``proof_sha256`` is the hash of all siblings on the way.  Null ids and groups come first.  Rows
    that repeat an id stand by their hash.  A lone row is its group's subroot, a lone group's subroot
    the root.  An empty table gives no rows."""
    spark, nodes_folder = docs.sparkSession, new_folder(docs.sparkSession, "merkle-nodes")
    group = F.col(group_col).cast("string")
    later = [(found or {}).get(c, F.col(c)) for c in columns]
    leaves = written(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),
        row_digest([F.col(c) for c in columns]).alias("digest"), F.unhex(row_digest(later)).alias("later")), "merkle-rows")
    leaves = written(_numbered(leaves, ["id", "digest"]), "merkle-numbered")
    tops, levels = _build(leaves.select("tree", "no", "size", "digest"), f"{nodes_folder}/groups")
    subroots = written(_numbered(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "levels", "digest"), ["name"]), "merkle-subroots")
    top, top_levels = _build(subroots.select("tree", "no", "size", "digest"), f"{nodes_folder}/top")
    lone = F.lit(top_levels == 0)
    groups = subroots.select(F.col("name").alias("tree"), "levels", F.col("no").alias("top_no"), lone.alias("lone"), F.col("digest").alias("subroot"))

    nodes = []
    for name, count, places in (("groups", levels, groups), ("top", top_levels, top.select("tree", "levels", F.lit(0).alias("top_no"), F.lit(True).alias("lone")))):
        if count:
            stored = spark.read.parquet(f"{nodes_folder}/{name}").join(places, "tree")
            nodes.append(_linked(F.col("level"), stored).select(_node(F.col("level"), F.col("no")).alias("node"), "parent", "place", "children"))
    schema = "node string, parent string, place int, children binary"
    linked = written(_union(nodes) if nodes else spark.createDataFrame([], schema), "merkle-linked")

    # Leaves of one run start together: the first fold and the first siblings are each leaf's own.
    run = _node(F.lit(1), F.col("no"))
    runs = leaves.groupBy("tree", F.floor(F.col("no") / FAN_OUT).alias("no")).agg(F.sort_array(F.collect_list(F.struct("no", "id", "digest", "later"))).alias("leaves"))
    runs = runs.join(groups, "tree").withColumn("run", run)
    siblings = F.transform("leaves", lambda x: F.unhex(x["digest"]))

    def others(_: Column, i: Column) -> Column:
        return F.array_join(F.transform(F.filter(siblings, lambda s, k: k != i), F.hex), "")

    def folded(x: Column, i: Column) -> Column:
        return F.unhex(F.sha2(F.lower(F.array_join(F.transform(siblings, lambda s, k: F.hex(F.when(k == i, x["later"]).otherwise(s))), "")), 256))

    single = F.col("levels") == 0
    runs = runs.withColumn("hashes", F.when(single, F.transform("leaves", lambda x: x["later"])).otherwise(F.transform("leaves", folded)))
    runs = runs.withColumn("own", F.when(single, F.array(F.lit(""))).otherwise(F.transform("leaves", others)))
    runs = written(_linked(F.when(single, F.lit(0)).otherwise(F.lit(1)), runs).drop("tree", "levels", "top_no", "lone", "no"), "merkle-runs")
    with _setting(spark, "spark.sql.cteRecursionRowLimit", "-1"):
        climbed = written(spark.sql(CLIMB, runs=runs.select("run", "parent", "place", "hashes"), nodes=linked), "merkle-climbed")
    only = top.first()
    root = F.lit(only.digest if only else None).cast("string")
    ends = runs.drop("hashes", "parent", "place").join(climbed, "run")
    each = ends.select("subroot", root.alias("root"), "proof", F.explode(F.arrays_zip("leaves", "own", "hashes")).alias("x"))
    folded_root = F.lower(F.hex("x.hashes"))
    return each.select(
        F.col("x.leaves.id").alias(id_col), F.col("x.leaves.digest").alias("leaf"), "subroot", "root",
        F.sha2(F.lower(F.concat("x.own", F.hex("proof"))), 256).alias("proof_sha256"), folded_root.alias("folded_root"), (folded_root == F.col("root")).alias("verified"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all ``documents``; a third of them are checked against a copy that lost its capital letters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return prove(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", {"text": text})
