"""Pack documents into as few token sequences of fixed capacity as possible.

All that matters for packing is how many pieces have each length, which is a table of at most
``capacity`` rows, however large the corpus. Sets of pieces that dominate all alternatives are
fixed first, by Martello and Toth's reduction: a long piece goes with the one that fills its
sequence exactly, or with the longest that fits if no two fit. That leaves a smaller problem, which
best-fit decreasing packs. Both work on counts, so a set found once is used for millions of
sequences. Pieces are then numbered within their length, and the number tells the place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.encoding import text_encoder
from shopflow.llm.tables import stored

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, place long"


def _dominating(left: np.ndarray, capacity: int, size: int) -> tuple[int, ...] | None:
    """The set around a piece of this size that dominates every other, if it is found: whatever
    may lie beside the piece in some best packing could make way for it."""
    room = capacity - size
    beside = left[:room + 1].copy()
    if size <= room:
        beside[size] -= 1
    sizes = np.flatnonzero(beside)
    if not len(sizes):
        return (size,)
    longest = int(sizes[-1])
    least = np.repeat(sizes[:3], np.minimum(beside[sizes[:3]], 3))[:3]
    if longest == room or least[:2].sum() > room or len(least) == 1:
        return size, longest
    if len(least) == 3 and least.sum() <= room:
        return None
    # At most two fit. For each, the longest that can join it: these pairs must not need more room.
    beside[longest] -= 1
    second = np.flatnonzero(beside[:room - longest + 1])
    second = int(second[-1]) if len(second) else 0
    beside[longest] += 1
    for one in sizes.tolist():
        beside[one] -= 1
        other = np.flatnonzero(beside[:min(one, room - one) + 1])
        beside[one] += 1
        if len(other) and other[-1] > second and one + other[-1] > longest:
            return None
    return (size, longest, second) if second else (size, longest)


def reduce_dominated(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix dominating sets as (sizes, copies), taking their pieces out of ``left``, the number of
    pieces by size, until no more are found."""
    fixed, before = [], -1
    while len(fixed) != before:
        before = len(fixed)
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size] and (found := _dominating(left, capacity, size)):
                need = Counter(found)
                copies = min(int(left[s]) // n for s, n in need.items())
                for s, n in need.items():
                    left[s] -= n * copies
                fixed.append((found, copies))
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces from the longest on, each where it leaves least room, as (sizes, copies)."""
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for size in np.flatnonzero(left)[::-1].tolist():
        n = int(left[size])
        while n:
            room = next((r for r in range(size, capacity + 1) if open_[r]), None)
            # Without a sequence that has room, as many new ones as it takes.
            sizes, copies = ((), n) if room is None else open_[room].pop()
            room = capacity if room is None else room
            each = min(room // size, n)
            used = min(copies, n // each)
            open_[room - each * size].append((sizes + (size,) * each, used))
            if sizes and copies > used:
                open_[room].append((sizes, copies - used))
            n -= used * each
    return [group for groups in open_ for group in groups]


def _pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's pieces, numbered within each length and task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for i, j, ids, sizes in text_encoder(tokenizer_file, spaces=True).encode(batch.column(1), end_id):
                count = -(-sizes // capacity)
                first = sizes - (count - 1) * capacity
                text = np.repeat(np.arange(j - i), count)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                length = np.where(piece == 0, first[text], capacity)
                start = np.where(piece == 0, 0, first[text] + (piece - 1) * capacity)
                data, ends = memoryview(ids.astype("<u4")).cast("B"), np.cumsum(length)
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                run = length[order]
                place = np.empty(len(length), dtype=np.int64)
                place[order] = seen[run] + np.arange(len(run)) - np.searchsorted(run, run)
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i).take(pa.array(text)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(np.full(len(text), part)), pa.array(place)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), end it with ``end_id`` and pack it: one row per
    piece with doc_id, piece (from 0), start (ids of its document before it), length, ids_crc32 (of
    its ids as little-endian 32-bit integers), sequence_id and offset (its place there).

    Only documents longer than ``capacity`` are cut; all their pieces but the first are full. A null
    text is as an empty one, just the end id. Repeated rows and null ids are packed like others. No
    documents give no rows. ``tokenizer_file`` names a byte-level tokenizer.
    """
    pieces = stored(_pieces(docs, tokenizer_file, end_id, capacity), "sequence-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        left[length] = n
    # Each place in a set takes as many pieces of its size in a row as the set has copies.
    taken, sequences, spans = np.zeros(capacity + 1, dtype=np.int64), 0, []
    for sizes, copies in reduce_dominated(left, capacity) + best_fit(left, capacity):
        offset = 0
        for size in sizes:
            spans.append(((size << 42) + taken[size], sequences, offset))
            taken[size] += copies
            offset += size
        sequences += copies
    spans.sort()
    begins, sequence, offsets = (np.array([s[i] for s in spans], dtype=np.int64) for i in range(3))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def seat(length: pa.Array, number: pa.Array) -> pa.Array:
        key = (length.to_numpy(zero_copy_only=False) << 42) + number.to_numpy(zero_copy_only=False)
        span = np.searchsorted(begins, key, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[span] + key - begins[span]), pa.array(offsets[span])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (pieces.join(bases, ["length", "part"]).withColumn("seat", seat("length", F.col("base") + F.col("place")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "seat.*"))
