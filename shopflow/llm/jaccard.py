"""Join documents whose word n-gram sets are similar, by MinHash banding and full verification.

Each distinct n-gram set gets a MinHash signature; bands of its rows are shuffled as hashes,
and sets that share a band hang together as a candidate group. Band and row numbers follow from
the similarity and the recall wanted at it. Every candidate pair is then verified on the full
n-gram sets: sets meet in square blocks, so a group of any size is spread over tasks and no pair
leaves a task as a row. Documents with equal sets are one set with copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.linking import MEMBERS, candidate_groups, classes, common_members, links_in_blocks, with_parts
from shopflow.llm.tables import stored
from shopflow.llm.words import mix, sliced_words

_SIGNED = "doc_id long, place long, key binary, size long, bands array<long>"


def banding(similarity: float, recall: float, budget: int = 160) -> tuple[int, int]:
    """(bands, rows) that find a pair of the given similarity with at least ``recall``: of the
    signatures of at most ``budget`` hashes, the one with the longest, most selective bands."""
    for rows in range(budget, 0, -1):
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-similarity ** rows)))
        if bands * rows <= budget:
            return bands, rows
    raise ValueError(f"no signature of {budget} hashes reaches recall {recall}")


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted. A text of fewer words is one gram of them
    all; a text without words has none."""
    for i, j, words in sliced_words(texts):
        grams = words.grams(n)
        for first, last in zip(words.offset[:-1].tolist(), words.offset[1:].tolist()):
            if last - first >= n:
                yield np.unique(grams[first:last - n + 1])
            else:
                few = words.hash[first:last]
                yield mix(few * np.arange(3, 2 * len(few) + 3, 2, dtype=np.uint64)).sum(keepdims=True)[:len(few)]


def _set_key(grams: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    return np.array([len(grams) + int(grams.sum()) & (1 << 64) - 1, int(mix(grams * np.uint64(0x9E3779B97F4A7C15)).sum())],
                    dtype=np.uint64).tobytes()


def _signatures(n: int, bands: int, rows: int):
    """Adds to each text its gram set's name, size and band hashes."""
    random = np.random.default_rng(1)
    factors = random.integers(1 << 63, size=(bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    band_factors = random.integers(1 << 63, size=(1, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(grams: np.ndarray) -> np.ndarray:
        least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(grams), 512):
            np.minimum(least, (factors * grams[at:at + 512]).min(axis=1), out=least)
        return mix((least.reshape(bands, rows) * band_factors).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_key(g), len(g), signature(g) if len(g) else None) for g in gram_sets(batch.column(2), n)]
            keys, sizes, signatures = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(signatures, pa.list_(pa.int64()))], ["doc_id", "place", "key", "size", "bands"])
    return signed


def _links(docs: DataFrame, sets: DataFrame, n: int, similarity: float, block_sets: int, block_grams: int) -> DataFrame:
    groups = candidate_groups(sets.select("node", F.explode("bands").alias("key")))
    members = (with_parts(groups.join(sets.drop("bands", "key"), "node"),
                          F.greatest(F.count("*") / block_sets, F.sum("size") / block_grams), "first", "copies")
               .select("first.*", "node", "copies", "places"))

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([g.tobytes() for g in gram_sets(batch.column(3), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], grams], names=[*batch.schema.names[:3], "item"])

    def similar(items: list[bytes]) -> np.ndarray:
        grams = [np.frombuffer(i, dtype=np.uint64) for i in items]
        size, common = np.array([len(g) for g in grams]), common_members(grams).astype(np.float64)
        return common / (size[:, None] + size[None, :] - common) >= similarity

    # One document of each set brings its text; equal rows bring it once.
    texts = (docs.join(members, docs["doc_id"].eqNullSafe(members["doc_id"]) & (docs["place"] == members["place"]))
             .select("node", "copies", "places", "text").dropDuplicates(["node"]).mapInArrow(with_grams, MEMBERS))
    return links_in_blocks(texts, similar)


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995,
                      block_sets: int = 1000, block_grams: int = 1 << 20) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, class_id (smallest doc_id that
    links reach from it), n_links (documents linked to it directly), place (a hash of the text) and
    kept (whether it is the one of its class to keep).

    Two documents link if their sets of word ``n``-grams have a Jaccard similarity of at least
    ``similarity``. A text of fewer words counts as one gram; a text without words, or null,
    links with nothing. Rows of equal id are rows of their own; a class of null ids only has a
    null class_id. Other columns are ignored; no documents give no rows.
    """
    bands, rows = banding(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("place"), "text")
    signed = stored(docs.mapInArrow(_signatures(n, bands, rows), _SIGNED), "jaccard-signatures")
    sets = stored(signed.where("size > 0").groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "place")).alias("first"), F.min("doc_id").alias("least_id"),
        F.first("size").alias("size"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "jaccard-sets")
    links = stored(_links(docs, sets, n, similarity, block_sets, block_grams), "jaccard-links")
    per_set = classes(sets.select("key", "node", "copies", "least_id", "first"), links, class_id="least_id", stays="first")
    row = F.struct("doc_id", "place")
    return (signed.select("doc_id", "place", "key", "size").join(per_set.select("key", "class_id", "stays", "n_links"), "key", "left")
            .select("doc_id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "place",
                    ((F.col("size") == 0) | row.eqNullSafe(F.col("stays"))).alias("kept")))
