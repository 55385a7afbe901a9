"""Exact top-k search by inner product with Fagin's threshold algorithm.

Queries and candidates meet in blocks. A block's candidates are dealt into groups of similar
vectors, and each group is sorted once along every dimension. The search walks these lists from
both ends in lock step and scores each candidate that turns up. It leaves a group as soon as a
query's k-th best score is above the bound: the score of a vector that has, in every dimension,
the best value not yet passed. A query starts in the group most like it, so that most other groups
are left before any of their candidates is scored. Where vectors show no groups, all are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in a group of similar ones, on average.
_GROUP = 256
#: Stands for the score of a place in a top k that no candidate has taken.
_NONE = -np.iinfo(np.int64).max


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where all sums fit it."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * queries.shape[1]
    return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64) if largest < 1 << 53 else queries @ rows.T


def _similar_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres of groups of similar rows, and each row's group, by a few rounds of k-means."""
    x = rows.astype(np.float64)
    centres = x[np.linspace(0, len(x) - 1, -(-len(x) // _GROUP)).astype(int)]
    for last in (False, False, False, True):
        group = (x @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)
        if not last:
            order, sizes = np.argsort(group, kind="stable"), np.bincount(group, minlength=len(centres))
            some = np.flatnonzero(sizes)
            centres = np.add.reduceat(x[order], (np.cumsum(sizes) - sizes)[some]) / sizes[some, None]
    return centres, group


def threshold_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                     k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's ``k`` best rows other than its own as (ids, scores), ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    best = np.full((len(queries), k), len(rows))  # places in ids, so that ties go by place
    score = np.full((len(queries), k), _NONE)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)

    def search(members: np.ndarray, active: np.ndarray) -> None:
        lists, n = np.argsort(rows[members], axis=0, kind="stable"), len(members)
        values = np.take_along_axis(rows[members], lists, axis=0)
        rank = np.empty_like(lists)
        np.put_along_axis(rank, lists, np.arange(n)[:, None], axis=0)
        depth = np.minimum(rank, n - 1 - rank).min(axis=1)
        seen = np.argsort(depth, kind="stable")
        depth, done, step = depth[seen], 0, 0
        while done < n:
            bound = _products(up[active], values[[n - 1 - step]]) + _products(down[active], values[[step]])
            active = active[score[active, -1] <= bound[:, 0]]
            if not len(active):
                return
            step = max(1, 2 * step)
            upto = int(np.searchsorted(depth, step))
            new = members[seen[done:upto]]
            found = _products(queries[active], rows[new])
            q, at = np.nonzero((found >= score[active, -1:]) & (ids[new] != query_ids[active, None]))
            # The places held so far and the new ones, best first within each query.
            query = np.concatenate([np.repeat(np.arange(len(active)), k), q])
            place = np.concatenate([best[active].ravel(), new[at]])
            value = np.concatenate([score[active].ravel(), found[q, at]])
            by = np.lexsort((place, -value, query))
            first = by[np.arange(len(by)) - np.searchsorted(query[by], query[by]) < k]
            best[active], score[active] = place[first].reshape(-1, k), value[first].reshape(-1, k)
            done = upto

    centres, group = _similar_groups(rows)
    home = (queries.astype(np.float64) @ centres.T).argmax(axis=1)
    members = [np.flatnonzero(group == g) for g in range(len(centres))]
    for at_home in (True, False):
        for g, some in enumerate(members):
            search(some, np.flatnonzero((home == g) == at_home))
    return [(ids[b[b < len(rows)]], s[b < len(rows)]) for b, s in zip(best, score)]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = 1024, block: int = 8192) -> DataFrame:
    """The ``k`` candidates of highest inner product with each query: query_id, rank (from 1),
    vec_id and score.

    Both inputs have vec_id and codes (array<long>), and each query's own id is no candidate for
    it. Ties go to the smaller vec_id. Vectors of different lengths are not compared. Null ids,
    null vectors and null components take no part; rows of equal id count once, as the smallest
    of their vectors. Scores must fit 64 bits. Fewer candidates give fewer rows.
    """
    def sound(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long"), "codes").where(F.col("vec_id").isNotNull() & F.forall("codes", lambda x: x.isNotNull()))
                .groupBy("vec_id").agg(F.min("codes").alias("codes")).withColumn("length", F.size("codes")))

    queries, candidates = sound(queries), sound(candidates)
    across, down = max(1, -(-queries.count() // query_block)), max(1, -(-candidates.count() // block))
    place = F.xxhash64("vec_id")

    def copies(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(place, F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("length", "q", "c", "vec_id", "codes").groupBy("length", "q", "c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = zip(*((t["vec_id"].to_numpy(), t["codes"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
                             if t.num_rows else (np.empty(0, dtype=np.int64), np.empty((0, 1), dtype=np.int64)) for t in (left, right)))
        found = threshold_search(ids[0], vectors[0], ids[1], vectors[1], k) if all(map(len, ids)) else []
        return pa.table({"query_id": pa.array(np.repeat(ids[0][:len(found)], [len(f[0]) for f in found]), pa.int64()),
                         "vec_id": pa.array(np.concatenate([f[0] for f in found] or [ids[1][:0]]), pa.int64()),
                         "score": pa.array(np.concatenate([f[1] for f in found] or [ids[1][:0]]), pa.int64())})

    found = (copies(queries, "q", across, "c", down).cogroup(copies(candidates, "c", down, "q", across))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
