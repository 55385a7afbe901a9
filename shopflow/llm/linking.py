"""Link similar items: candidates from shared keys, verified pair by pair in blocks.

Items that share a key hang together as a component. A dense component, such as copies of one text,
is compared as a whole. In a loose one, such as a chain of weakly similar items, only those that
share a key are compared, and a pair counts under its smallest shared key alone. Each component
takes the way that compares fewer pairs.

The items of such a group then meet in square blocks of bounded size: each part of a group meets
itself and every other part. So a group of any size is spread over tasks, and no pair leaves a task
as a row: a block returns how many links each item has, and one item that it hangs together with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import components
from shopflow.llm.tables import stored

LINKS = "node long, links long, other long"

#: Items to compare, with the groups that each is in: its part of the group's parts, and the node's
#: keys that come before the group's.
MEMBERS = "node long, copies long, places array<struct<group:long,earlier:array<long>,parts:int,part:int>>, item binary"


def candidate_groups(keys: DataFrame) -> DataFrame:
    """Groups to compare, from distinct rows (node, key): rows (node, group, earlier), where
    ``earlier`` holds the smaller keys under which pairs of the node may have met already."""
    sizes = keys.groupBy("key").agg(F.min("node").alias("least"), F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(sizes, "key"), "linking-keys")
    nodes = (shared.groupBy("node").agg(F.collect_set("key").alias("keys"), F.sum("size").alias("meets"))
             .join(components(shared.select(F.col("node").alias("a"), F.col("least").alias("b"))), "node"))
    nodes = stored(nodes, "linking-nodes")
    loose = stored(nodes.groupBy("component").agg(F.count("*").cast("double").alias("n"), F.sum("meets").alias("meets"))
                   .where("meets < n * n").select("component", F.lit(True).alias("loose")), "linking-loose")
    groups = F.when(F.col("loose"), F.col("keys")).otherwise(F.array("component"))
    return (nodes.join(loose, "component", "left").select("node", "keys", "loose", F.explode(groups).alias("group"))
            .select("node", "group", F.when(F.col("loose"), F.filter("keys", lambda k: k < F.col("group"))).otherwise(F.array().cast("array<long>")).alias("earlier")))


def with_parts(members: DataFrame, parts: Column, *kept: str) -> DataFrame:
    """One row per node of members (node, group, earlier, ...), with the columns ``kept`` and its
    places: its groups with their number of parts, an aggregate over the group, and its own part."""
    sizes = members.groupBy("group").agg(F.ceil(parts).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    return (members.join(sizes, "group").groupBy("node")
            .agg(*(F.first(c).alias(c) for c in kept), F.collect_list(F.struct("group", "earlier", "parts", part)).alias("places")))


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share, from slices of their sets-by-members matrix."""
    member = np.repeat(np.arange(len(sets)), [len(g) for g in sets])
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[gram] > 1
    gram, member = np.unique(gram[shared], return_inverse=True)[1], member[shared]
    order = np.argsort(gram, kind="stable")
    gram, member = gram[order], member[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, (1 << 22) // len(sets))
    for low in range(0, int(gram.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(gram, [low, low + width])
        has = np.zeros((len(sets), min(width, int(gram[-1]) + 1 - low)), dtype=np.float32)
        has[member[a:b], gram[a:b] - low] = 1
        common += has @ has.T
    return common


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links reach from it."""
    group = np.full(len(linked), -1)
    for i in range(len(linked)):
        front = np.array([i]) if group[i] < 0 else []
        while len(front):
            group[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
    return group


def links_in_blocks(members: DataFrame, similar: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The links among ``members``, as rows (node, links, other). ``similar`` says of a block's
    items which pairs link."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        node, copies, side = (np.array([r[i] for r in rows], dtype=np.int64) for i in range(3))
        linked = similar([r[4] for r in rows])
        linked &= side[:, None] != side[None, :] if side.any() else ~np.eye(len(node), dtype=bool)
        if any(r[3] for r in rows):
            linked &= common_members([np.array(r[3], dtype=np.int64) for r in rows]) == 0
        some = np.flatnonzero(linked.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array((linked @ copies)[some]), pa.array(node[linked_groups(linked)[some]])],
            ["node", "links", "other"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            for *name, node, copies, side, earlier, item in zip(*(c.to_pylist() for c in batch.columns)):
                if name != block and held:
                    yield links(held)
                    held = []
                block = name
                held.append((node, copies, side, earlier, item))
        if held:
            yield links(held)

    part, other = F.col("part"), F.col("with")
    return (members.select("node", "copies", "item", F.inline("places"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
            .select("group", F.least(part, other).alias("low"), F.greatest(part, other).alias("high"), "node", "copies",
                    F.when(part < other, 1).when(part > other, 2).otherwise(0).alias("side"), "earlier", "item")
            .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
            .mapInArrow(verified, LINKS))


def classes(nodes: DataFrame, links: DataFrame, **least: str) -> DataFrame:
    """Add to nodes (node, copies, ...) n_links, the other copies of the node and those of the nodes
    linked to it, and for each ``name=column`` the column's least value among all nodes that links
    reach."""
    reached = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return (named.join(named.groupBy("component").agg(*(F.min(c).alias(name) for name, c in least.items())), "component")
            .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
            .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))).drop("component", "links"))
