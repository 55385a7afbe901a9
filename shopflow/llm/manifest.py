"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of a tree per group, in order; every ``ARITY`` nodes in a row become one above,
until one is left. The groups' roots form another such tree. Only every few levels are written.
Proofs are made from the top down: each stored node heads an aligned subtree of at most
``ARITY ** LEVELS`` stored nodes below, whose missing levels are computed again in one row, give
their siblings to the proofs, and are dropped. So no task ever holds more of a tree than that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

ARITY, LEVELS = 3, 4
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row's values: each as its length in bytes, a colon and the value, or a dash
    if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _height(size: Column) -> Column:
    """How many levels lie above that many leaves."""
    return F.size(F.filter(F.array(*(F.lit(ARITY ** i) for i in range(39))), lambda p: p < size))


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, F.lit(ARITY)), ""), 256))


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """The aligned subtrees over stored nodes: their nodes in order, as ``l0``, and the levels
    above them up to ``l4``, null above the tree's root."""
    trees = (nodes.groupBy("group", "size", F.floor(F.col("index") / ARITY ** LEVELS).alias("subtree"))
             .agg(F.array_sort(F.collect_list(F.struct("index", "digest", "row"))).alias("nodes"))
             .select("*", F.col("nodes.digest").alias("l0"), (_height(F.col("size")) - level).alias("above")))
    for i in range(LEVELS):
        trees = trees.withColumn(f"l{i + 1}", F.when(F.col("above") > i, _parents(F.col(f"l{i}"))))
    return trees


def write_levels(leaves: DataFrame, order: list[str], name: str) -> list[DataFrame]:
    """Write the trees over ``leaves`` (group, digest, row and more columns to ``order`` by), one
    table per stored level: (group, size, index, digest, row), where size counts a group's leaves
    and ``row`` stays with the leaves."""
    # Range partitioning reads its input twice, so digests are stored before it.
    sorted_ = (stored(leaves, f"{name}-leaves").repartitionByRange(F.col("group").asc_nulls_first(), *order, "digest")
               .sortWithinPartitions("group", *order, "digest").select("group", "digest", "row")
               .withColumn("place", F.monotonically_increasing_id()))
    placed = stored(sorted_.withColumn("part", F.shiftright("place", 33)), f"{name}-sorted")
    parts = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(F.col("group").alias("of"), F.col("part").alias("at"), F.sum("n").over(group).alias("size"),
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    level = (placed.join(shifts, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
             .select("group", "size", (F.col("place") + F.col("shift")).alias("index"), "digest", "row"))
    levels = [stored(level, f"{name}-level-0")]
    height = levels[0].agg(_height(F.max("size"))).first()[0]
    for below in range(0, max(height, 1), LEVELS):
        nodes = levels[-1] if below == 0 else levels[-1].where(_height(F.col("size")) > below)
        tops = F.get(F.coalesce(*(f"l{i}" for i in range(LEVELS, -1, -1))), F.lit(0))
        levels.append(stored(_subtrees(nodes, below).select(
            "group", "size", F.col("subtree").alias("index"), tops.alias("digest"),
            F.lit(None).cast(level.schema["row"].dataType).alias("row")), f"{name}-level-{below + LEVELS}"))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """(group, digest) of every tree's root."""
    tops = [nodes.where((_height(F.col("size")) <= LEVELS * i) & ((_height(F.col("size")) > LEVELS * (i - 1)) | F.lit(i == 1)))
            for i, nodes in enumerate(levels) if i]
    return reduce(DataFrame.union, tops).select("group", "digest")


def tree_proofs(levels: list[DataFrame], heads: DataFrame) -> DataFrame:
    """(group, digest, row, path, head) of every leaf. Its path has for each level, from the leaf
    up, the siblings left and right of it, joined. ``heads`` (group, path, head) has how each root
    goes on, and what else to add to a group's leaves."""
    above = None
    for i in range(len(levels) - 2, -1, -1):
        nodes = levels[i] if i == 0 else levels[i].where(_height(F.col("size")) > LEVELS * i)
        trees = _subtrees(nodes, LEVELS * i)

        def siblings(level: int, place: Column) -> Column:
            at = F.floor(place / ARITY ** level).cast("int")
            before, row = at % ARITY, F.col(f"l{level}")
            return F.struct(F.array_join(F.slice(row, at - before + 1, before), "").alias("left"),
                            F.array_join(F.slice(row, at + 2, ARITY - 1 - before), "").alias("right"))

        # Roots at the top of these subtrees go on in the heads, other nodes in the level above.
        top = heads.join(nodes.where("index = 0").select(F.col("group").alias("of"), "size"), F.col("group").eqNullSafe(F.col("of")))
        top = top.where(_height(F.col("size")) <= LEVELS * (i + 1)).select("group", F.lit(0).cast("long").alias("index"), "path", "head")
        above = top if above is None else top.union(above.select("group", "index", "path", "head"))
        above = above.select(F.col("group").alias("of"), F.col("index").alias("at"), F.col("path").alias("rest"), "head")
        paths = F.transform("nodes", lambda node, place: F.struct(
            node["index"].alias("index"), node["digest"].alias("digest"), node["row"].alias("row"),
            F.concat(F.slice(F.array(*(siblings(k, place) for k in range(LEVELS))), F.lit(1), F.greatest(F.least("above", F.lit(LEVELS)), F.lit(0))),
                     F.col("rest")).alias("path")))
        above = (trees.join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("subtree") == F.col("at")))
                 .select("group", "head", F.explode(paths).alias("leaf")).select("group", "head", "leaf.*"))
        above = above if i == 0 else stored(above, "manifest-paths")
    return above.select("group", "digest", "row", "path", "head")


def manifest_proofs(docs: DataFrame, group: str, order: list[str], digest: Column, row: Column) -> DataFrame:
    """Write a manifest of ``docs`` and prove each row: (row, leaf, subroot, root, path).

    ``digest`` makes a row's leaf and ``row`` is kept with it. Groups are ordered by value, null
    first; rows within one by ``order`` and then by digest, so repeated rows change nothing but the
    number of leaves. A group of one row has its leaf for a root. No rows give no proofs.
    """
    leaves = docs.select(F.col(group).alias("group"), *order, digest.alias("digest"), row.alias("row"))
    levels = write_levels(leaves, order, "manifest")
    subroots = stored(tree_roots(levels), "manifest-subroots")
    groups = write_levels(subroots.select(F.lit(0).alias("group"), F.col("group").alias("value"), "digest",
                                          F.struct("group").alias("row")), ["value"], "manifest-groups")
    root = tree_roots(groups).first()
    whole = docs.sparkSession.range(1).select(F.lit(0).alias("group"), F.array().cast(_PATH).alias("path"), F.lit("").alias("head"))
    heads = tree_proofs(groups, whole).select(F.col("row.group").alias("group"), "path", F.col("digest").alias("head"))
    return (tree_proofs(levels, stored(heads, "manifest-heads"))
            .select("row", F.col("digest").alias("leaf"), F.col("head").alias("subroot"), F.lit(root and root.digest).cast("string").alias("root"), "path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """The SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)
