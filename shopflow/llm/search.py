"""Ranked lexical search: the best documents for each query by the terms they share.

Every task takes its documents in blocks. For a query, a block's documents are grouped by which of
the query's terms they hold: one bitmap per document, equal bitmaps together. A group's score is
bounded by its terms alone, so groups are scored from the highest bound down, until none left can
enter the query's best. Only those leave a task. Rare terms decide most searches early, however
many documents hold the common ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import TERMS, Words, text_slices
from shopflow.operators import top_n_per_group

#: Cells of a block's table of documents by terms.
_CELLS = 1 << 23
_FOUND = "query long, doc_id long, score long"


class _Query(NamedTuple):
    terms: np.ndarray    # places in the sorted terms of all queries
    weights: np.ndarray  # of each, times how often the query holds it


def _frequencies(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and for each text and sought term in it, in order: the text,
    the term's place in ``terms`` and how often it occurs."""
    lengths, keys, counts = np.zeros(len(texts), dtype=np.int64), [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for i, j, _, data, bounds in text_slices(texts, breaks=TERMS["breaks"]):
        words = Words(data, bounds, **TERMS)
        lengths[i:j] += np.diff(words.offset)
        if not len(terms):
            continue
        at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
        sought = np.flatnonzero(terms[at] == words.hash)
        text = i + np.searchsorted(words.offset, sought, side="right") - 1
        key, count = np.unique(text * len(terms) + at[sought], return_counts=True)
        if len(key) and len(keys[-1]) and key[0] == keys[-1][-1] or i + 1 == j:  # perhaps a text that went on
            merged, inverse = np.unique(np.concatenate([keys[-1], key]), return_inverse=True)
            key, count = merged, np.bincount(inverse, weights=np.concatenate([counts[-1], count])).astype(np.int64)
            keys.pop(), counts.pop()
        keys.append(key)
        counts.append(count)
    key = np.concatenate(keys)
    return lengths, key // max(len(terms), 1), key % max(len(terms), 1), np.concatenate(counts)


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The documents with a term, all their terms, and how many documents hold each sought term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, some = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            lengths, _, term, _ = _frequencies(batch.column(0), terms)
            held += np.bincount(term, minlength=len(terms))
            total, some = total + int(lengths.sum()), some + int((lengths > 0).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(terms))), pa.array(np.concatenate([[some, total], held]))], ["term", "n"])
    found = dict(docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(terms))], dtype=np.int64)


def _gain(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 12 * length)


def _best(query: _Query, table: np.ndarray, length: np.ndarray, doc_ids: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of a block's ``k`` best documents for a query, leaving out scores below ``least``."""
    counts = table[:, query.terms]
    holders = np.flatnonzero(counts.any(axis=1))
    counts = counts[holders]
    if not len(holders):
        return holders, np.empty(0, dtype=np.int64)
    bits = np.packbits(counts > 0, axis=1)
    masks, group = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_inverse=True)
    holds = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(query.terms)).astype(np.int64)
    # No document has a term more often, or fewer terms in all.
    bound = holds @ (query.weights * _gain(counts.max(axis=0).astype(np.int64), length[holders].min()))
    order = np.argsort(-bound, kind="stable")
    members = np.argsort(group, kind="stable")
    begins = np.searchsorted(group[members], np.arange(len(masks) + 1))
    rows, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    at, step = 0, 16
    while at < len(order) and bound[order[at]] >= max(least, 1):
        now = order[at:at + step]
        some = np.concatenate([members[begins[g]:begins[g + 1]] for g in now.tolist()])
        score = _gain(counts[some].astype(np.int64), length[holders[some], None]) @ query.weights
        rows, scores = np.concatenate([rows, holders[some]]), np.concatenate([scores, score])
        keep = np.lexsort((doc_ids[rows], -scores))[:k]
        rows, scores = rows[keep], scores[keep]
        if len(rows) == k:
            least = max(least, int(scores[-1]))
        at, step = at + step, 2 * step
    keep = scores >= max(least, 1)
    return rows[keep], scores[keep]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, queries_at_once: int = 1000) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text): item_id,
    rank from 1, doc_id and score.

    A shared term counts by its rarity, by how often the document holds it, and for more in shorter
    documents; repeated terms of a query count again. Scores are whole numbers above 0; ties go to
    the smaller doc_id, a null one last. A null or empty text matches nothing. Repeated documents are ranked each for
    itself, repeated queries answered once. All documents are read twice for every block of about
    ``queries_at_once`` queries, which is what a task has in memory.
    """
    queries = queries.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    blocks = max(1, -(-queries.count() // queries_at_once))
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search(docs, sorted((tuple(q) for q in some), key=repr), k)
        found = part if found is None else found.union(part)
    return found


def _search(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    hashes = [np.concatenate([Words(data, bounds, **TERMS).hash for *_, data, bounds in text_slices(pa.array([text]), breaks=TERMS["breaks"])]
                             or [np.empty(0, dtype=np.uint64)]) for _, text in items]
    terms = np.unique(np.concatenate([*hashes, np.empty(0, dtype=np.uint64)]))
    n, total, held = _statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in held.tolist()], dtype=np.int64)
    queries = []
    for found in hashes:
        term, times = np.unique(np.searchsorted(terms, found), return_counts=True)
        # Terms that no document holds can't score.
        term, times = term[held[term] > 0], times[held[term] > 0]
        queries.append(_Query(term, times * weight[term]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(queries)
        last = np.iinfo(np.int64).max
        size = max(1, _CELLS // max(len(terms), 1))
        for batch in batches:
            lengths, text, term, count = _frequencies(batch.column(1), terms)
            doc_ids = batch.column(0).fill_null(last).to_numpy(zero_copy_only=False)
            norm = 75 + 25 * lengths * n // max(total, 1)
            for a in range(0, len(lengths), size):
                within = slice(*np.searchsorted(text, [a, a + size]))
                table = np.zeros((min(size, len(lengths) - a), len(terms)), dtype=np.int32)
                table[text[within] - a, term[within]] = count[within]
                for q, query in enumerate(queries):
                    ids, scores = best[q]
                    rows, more = _best(query, table, norm[a:a + size], doc_ids[a:a + size], k, int(scores[-1]) if len(ids) == k else 1)
                    if len(rows):
                        ids, scores = np.concatenate([ids, doc_ids[a + rows]]), np.concatenate([scores, more])
                        keep = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[keep], scores[keep]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids = np.concatenate([np.empty(0, dtype=np.int64), *(ids for ids, _ in best)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=ids == last), pa.array(np.concatenate([np.empty(0, dtype=np.int64), *(s for _, s in best)]))],
            ["query", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, _FOUND)
    ranked = top_n_per_group(found, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    names = F.array(*(F.lit(item).cast("long") for item, _ in items)) if items else F.array().cast("array<long>")
    return ranked.select(F.get(names, F.col("query").cast("int")).alias("item_id"), F.col("rank").cast("int"), "doc_id", "score")
