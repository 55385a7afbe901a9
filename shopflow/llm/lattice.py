"""Find near-duplicate vectors by hashing them to points of the E8 lattice.

Random projections take a unit vector to eight dimensions in several tables, where its cell is
the nearest point of E8, the densest lattice there. A vector is also entered in the neighbouring
cells that it is nearest to, so two close vectors on either side of a border still meet. Vectors
that share a cell in any table are candidates, and their cosine is verified.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.linking import MEMBERS, candidate_groups, classes, links_in_blocks, with_parts
from shopflow.llm.tables import stored
from shopflow.llm.words import mix

#: Vectors whose cells are found at a time.
_ROWS = 4096


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """The 240 lattice points around the origin: two coordinates of 1 or -1, or all of 1/2 or
    -1/2 with an even number of minus signs."""
    pairs = [[a * (k == i) + b * (k == j) for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [h for h in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in h) % 2 == 0]
    return np.array(pairs + halves, dtype=np.float64)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: integers of even sum, or those plus 1/2."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.round(x)
        off = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near
    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(unit: np.ndarray, labels: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Hashes of each unit vector's cells: its own and the nearest neighbours in every table."""
    random, out = np.random.default_rng(unit.shape[1]), []
    power = np.cumprod(np.full(8, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)
    for table in range(tables):
        x = unit @ (random.normal(size=(unit.shape[1], 8)) * scale)
        own = nearest_point(x)
        beside = np.argsort(-((x - own) @ shortest_vectors().T), axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + shortest_vectors()[beside]], axis=1)
        codes = ((points * 2).astype(np.int64).view(np.uint64) * power).sum(axis=2)
        out.append(mix(mix(codes + np.uint64(table)) + labels.astype(np.int64).view(np.uint64)[:, None]))
    return np.concatenate(out, axis=1).view(np.int64)


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, tables: int = 8, probes: int = 4,
                    scale: float = 2.0, block: int = 2000) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other vectors
    of its label with a cosine of at least ``similarity``), component_id (smallest vec_id that
    links reach, itself included) and kept (whether it is that one).

    Links join only vectors of one length. Vectors that are null, empty or zero, or hold null or
    non-finite components, and those without a label link with nothing. Equal vectors are compared
    once and all link; rows of equal id are rows of their own. Other columns are ignored; no
    vectors give no rows. The defaults find over 99% of links at a cosine of 0.98.
    """
    narrow = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    sound = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    grouped = (narrow.where(sound).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
               .withColumn("node", F.monotonically_increasing_id()))
    points = stored(grouped, "lattice-vectors")

    def unit(rows: pa.Array) -> np.ndarray:
        values = rows.values.to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        return values / np.sqrt((values * values).sum(axis=1, keepdims=True))

    def in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                for at in range(0, len(rows), _ROWS):
                    part = batch.take(pa.array(rows[at:at + _ROWS]))
                    found = cells(unit(part.column(2).take(pa.array(range(part.num_rows)))), part.column(1).to_numpy(), tables, probes, scale)
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column(0).to_numpy(), found.shape[1])),
                                                      pa.array(found.ravel())], ["node", "key"])

    def similar(items: list[bytes]) -> np.ndarray:
        out = np.zeros((len(items), len(items)), dtype=bool)
        lengths = np.array([len(i) for i in items])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            values = unit(pa.array([np.frombuffer(items[r]) for r in rows]))
            out[np.ix_(rows, rows)] = values @ values.T >= similarity
        return out

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [np.asarray(v.values).tobytes() for v in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(items, pa.binary())], names=[*batch.schema.names[:3], "item"])

    groups = candidate_groups(stored(points.select("node", "label", "embedding").mapInArrow(in_cells, "node long, key long"), "lattice-cells"))
    members = with_parts(groups, F.count("*") / block).join(points, "node").select("node", "copies", "places", "embedding")
    links = stored(links_in_blocks(members.mapInArrow(packed, MEMBERS), similar), "lattice-links")
    found = classes(points, links, class_id="least_id").select("label", "embedding", "class_id", "n_links")
    return (narrow.join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
