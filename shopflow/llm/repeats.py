"""Remove passages that a corpus repeats, found with prefix-partitioned suffix trees.

The suffixes of all texts, cut at ``window`` words, are split into small groups by prefix: the
words of a suffix up to and including the least of its 8-word grams (by hash), whose gram names
the group. Equal suffixes have equal prefixes, so they meet; prefixes vary in length, so that
neighbouring suffixes of a text share a group and travel as one segment. A group that is too
large is split by longer prefixes. In each group, a tree over the distinct segments' suffixes
grows from the root by edges of seven words, and nodes with one leaf are dropped: what is left
at full depth are the windows that occur again, and adjacent ones join into maximal repeats.

Groups with a single segment have no repeats and end after a count; copies of a segment are
counted, not gathered. So a passage in a third of all documents costs one segment in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored
from shopflow.llm.words import Words, mix, sliced_words

_GRAM, _EDGE = 8, 7
_RUN = "doc_id long, place long, first int, n int, key long, segment long"
_SEGMENT = "key long, part int, parts int, segment long, n int, words binary"


def _runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share the place of their least gram: the text and first word of
    each run, its number of windows, its gram and a hash of all its words."""
    n = len(words) - window + 1
    if n < 1:
        return (np.empty(0, dtype=np.int64),) * 5
    least = words.grams(_GRAM)
    place, span = np.arange(len(least)), 1
    while span < window - _GRAM + 1:
        step = min(span, window - _GRAM + 1 - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    text = np.repeat(np.arange(len(words.offset) - 1), np.diff(words.offset))[:n]
    whole = np.arange(n) + window <= words.offset[text + 1]
    begins = np.ones(n, dtype=bool)
    begins[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins & whole)
    size = np.bincount(np.cumsum(begins & whole)[whole] - 1, minlength=len(first))
    windows = words.grams(window)
    # The first and the last window overlap, so they cover the run.
    segment = mix(windows[first] * np.uint64(3) + windows[first + size - 1] * np.uint64(5) + size.astype(np.uint64))
    return text[first], first - words.offset[text[first]], size, least[first], segment


def repeated_suffixes(key: np.ndarray, words: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes occur more than once: the leaves, by index, of those tree nodes at depth
    ``window`` that have several. A suffix is its group's key and its start in ``words``."""
    power = np.uint64(0x9E3779B97F4A7C15)
    left, node = np.arange(len(start)), mix(key.astype(np.uint64) + np.uint64(1))
    for depth in range(0, window, _EDGE):
        for word in range(depth, min(depth + _EDGE, window)):
            node = node * power + words[start[left] + word]
        node = mix(node)
        _, same, leaves = np.unique(node, return_inverse=True, return_counts=True)
        several = leaves[same] > 1
        left, node = left[several], node[several]
    return left


def _trees(window: int, chunk: int = 20_000):
    """Marks each segment's repeated windows; partitions hold whole groups, in order."""
    def marks(rows: list[tuple]) -> pa.RecordBatch:
        key, part, parts, segment, n = (np.array([r[i] for r in rows], dtype=np.int64) for i in range(5))
        words = np.frombuffer(b"".join(r[5] for r in rows), dtype=np.uint64)
        row = np.repeat(np.arange(len(rows)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(np.cumsum(n + window - 1) - (n + window - 1), n) + within
        if parts.max() > 1:
            mine = _long_prefix(words, start, window) % parts[row].astype(np.uint64) == part[row].astype(np.uint64)
            row, within, start = row[mine], within[mine], start[mine]
        found = repeated_suffixes(key[row], words, start, window)
        mask = np.zeros(len(rows), dtype=np.int64)
        np.bitwise_or.at(mask, row[found], np.int64(1) << within[found])
        some = np.flatnonzero(mask)
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (key, segment, mask)], ["key", "segment", "mask"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != group and len(held) >= chunk:
                    yield marks(held)
                    held = []
                group = row[:2]
                held.append(row)
        if held:
            yield marks(held)
    return trees


def _long_prefix(words: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    total = np.zeros(len(start), dtype=np.uint64)
    for i in range(window):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[start + i]
    return mix(total)


def _segments(window: int):
    """Cuts the listed segments out of each text, once for every part of its group."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in sliced_words(batch.column(0)):
                out = []
                for text, wanted in zip(words.offset[:-1].tolist(), batch.column(1).slice(i, j - i).to_pylist()):
                    for s in wanted:
                        own = words.hash[text + s["first"]:text + s["first"] + s["n"] + window - 1]
                        parts = [0] if s["parts"] == 1 else np.unique(
                            _long_prefix(own, np.arange(s["n"]), window) % np.uint64(s["parts"])).tolist()
                        out += [(s["key"], p, s["parts"], s["segment"], s["n"], own.tobytes()) for p in parts]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                        ["key", "part", "parts", "segment", "n", "words"])
    return cut


def _without(window: int):
    @F.arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for i, j, words in sliced_words(texts):
            data = words.data.tobytes()
            for a, b, marks in zip(words.offset[:-1].tolist(), words.offset[1:].tolist(), repeats.slice(i, j - i).to_pylist()):
                keep = np.ones(b - a, dtype=bool)
                for s in marks or ():
                    mask, at = s["mask"] & ((1 << s["n"]) - 1), s["first"]
                    while mask:
                        low = (mask & -mask).bit_length() - 1
                        run = ((~(mask >> low)) & -(~(mask >> low))).bit_length() - 1
                        keep[at + low:at + low + run + window - 1] = False
                        mask &= ~(((1 << run) - 1) << low)
                left = a + np.flatnonzero(keep)
                n_words.append(b - a)
                n_removed.append(b - a - len(left))
                kept.append(b" ".join([data[x:y] for x, y in zip(words.start[left].tolist(), words.end[left].tolist())]))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])
    return without


def remove_repeats(docs: DataFrame, window: int = 35, group_segments: int = 20_000) -> DataFrame:
    """Take from every text each word covered by a run of ``window`` words that also starts
    anywhere else, in the same text or another; every occurrence goes.

    ``docs`` has doc_id (returned as a long) and text; its columns come back in the struct ``document``, so no name
    can clash, beside the struct ``kept``: n_words, n_removed and text, the kept words joined by
    one space. Windows are judged on the input. Null and short texts lose nothing (a null text
    has no words), equal rows repeat each other, ids may be null or equal, and no documents give
    no rows. ``window`` is 8 to 70 words.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, words in sliced_words(batch.column(2)):
                text, first, size, key, segment = _runs(words, window)
                rows = pa.array(text + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first, pa.int32()), pa.array(size, pa.int32()),
                     pa.array(key.view(np.int64)), pa.array(segment.view(np.int64))], ["doc_id", "place", "first", "n", "key", "segment"])

    others = [F.struct(*rest).alias("rest")] if (rest := [c for c in docs.columns if c not in ("doc_id", "text")]) else []
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("place"), "text", *others)
    texts = rows.select("doc_id", "place", "text")
    found = stored(texts.mapInArrow(runs, _RUN), "repeats-runs")
    again = found.groupBy("key").count().where("count > 1").select("key")
    found = stored(found.join(again, "key"), "repeats-shared")
    segments = stored(found.groupBy("key", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "place", "first", "n")).alias("at")), "repeats-segments")
    parts = segments.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / group_segments).cast("int").alias("parts"))
    listed = (segments.join(parts, "key")
              .groupBy("at.doc_id", "at.place").agg(F.collect_list(F.struct("key", "segment", "at.first", "at.n", "parts")).alias("wanted")))
    # Equal rows bring their text once.
    cut = (texts.join(listed, texts["doc_id"].eqNullSafe(listed["doc_id"]) & (texts["place"] == listed["place"]))
           .select(listed["doc_id"], listed["place"], "text", "wanted").dropDuplicates(["doc_id", "place"])
           .select("text", "wanted").mapInArrow(_segments(window), _SEGMENT))
    trees = (cut.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(_trees(window), "key long, segment long, mask long")
             .groupBy("key", "segment").agg(F.bit_or("mask").alias("mask")))
    # All windows of a segment with copies are repeats.
    marked = (segments.join(trees, ["key", "segment"], "left")
              .select("key", "segment", F.when(F.col("copies") > 1, -1).otherwise(F.col("mask")).alias("mask")).where("mask is not null"))
    # Stored, so that the next join only shuffles both sides and Spark can split a passage that very many texts share.
    marked = stored(marked, "repeats-marked")
    repeats = (found.join(marked, ["key", "segment"])
               .groupBy("doc_id", "place").agg(F.collect_set(F.struct("first", "n", "mask")).alias("repeats")))
    document = F.struct(*(rows[c] if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))
    # Without other columns, this join and the first one share one shuffle of the texts.
    return (rows.join(repeats, rows["doc_id"].eqNullSafe(repeats["doc_id"]) & (rows["place"] == repeats["place"]), "left")
            .select(document.alias("document"), _without(window)(rows["text"], "repeats").alias("kept")))
