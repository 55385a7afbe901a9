"""Pack documents into batches of a token budget, in length buckets with least padding.

A document of ``length`` tokens is cut into pieces of at most ``max_length``. The histogram of
piece lengths has at most ``max_length`` rows, whatever the input, so dynamic programming over
it finds the bucket lengths that leave the least padding over all pieces. Batches then form
inside each bucket: as many pieces, padded to the bucket's length, as fit the budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

_SHARDS = 1024


def bucket_lengths(counts: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, the last the longest that occurs, such that padding every
    piece to the next of them adds the fewest tokens."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    if not len(lengths):
        return []
    number = np.cumsum([0] + [counts[n] for n in lengths.tolist()])
    tokens = np.cumsum([0] + [counts[n] * n for n in lengths.tolist()])
    n = len(lengths)
    # best[j]: least padding of the j shortest lengths with the buckets so far.
    best, choices = np.full(n + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        new, choice = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            padded = best[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            i = int(np.argmin(padded))
            if padded[i] < new[j]:
                new[j], choice[j] = padded[i], i
        best = new
        choices.append(choice)
    out, j = [], n
    for choice in reversed(choices):
        if choice[j] >= 0:
            out.append(int(lengths[j - 1]))
            j = int(choice[j])
    return sorted(out)


def pack(docs: DataFrame, length: Column, max_length: int = 2048, buckets: int = 16,
         batch_tokens: int = 65_536, order: Column | None = None) -> DataFrame:
    """One row per piece: doc_id, start and length (tokens of the document), bucket_length (the
    piece's padded length) and batch (a number within its bucket).

    ``length`` counts a row's tokens; null or less than 1 counts as 1, for the end token that
    also an empty document has. Every row is packed, equal rows and null ids included; other
    columns are ignored. All batches of a bucket but the last are full. No documents give no
    rows.

    With ``order``, a bucket's batches follow it, and a column more, place, rises with it over all
    pieces: read in the order of their least places, batches of all buckets keep to it. Without
    it, every batch draws from all documents.
    """
    tokens = F.greatest(F.coalesce(length, F.lit(1)), F.lit(1)).cast("long")
    placed = [] if order is None else ["order"]
    pieces = (docs.select("doc_id", tokens.alias("tokens"), *(order.alias(c) for c in placed))
              .select("doc_id", "tokens", *placed,
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(max_length).cast("long"))).alias("start"))
              .select("doc_id", "start", F.least(F.lit(max_length), F.col("tokens") - F.col("start")).cast("int").alias("length"), *placed))
    pieces = stored(pieces, "packing-pieces")
    # At most max_length rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    bounds = F.array(*map(F.lit, bucket_lengths(counts, buckets))).cast("array<int>")
    # Numbers within a bucket: a window numbers each of many small shards, and the shards'
    # sizes say where each begins. Rows get their shard by number, so equal rows spread.
    row = F.monotonically_increasing_id()
    if order is None:
        dealt, shard = pieces.withColumn("row", row), F.pmod(F.xxhash64("row"), F.lit(_SHARDS))
    else:
        # Shards are the sorted partitions, which the upper bits of a row's number name. They are
        # stored, since each sort may draw their bounds elsewhere.
        key = ["order", "start", "row"]
        dealt = stored(pieces.withColumn("row", row).repartitionByRange(*key).sortWithinPartitions(*key)
                       .select("doc_id", "start", "length", row.alias("row")), "packing-order")
        shard = F.shiftright("row", 33)
    dealt = (dealt.withColumn("bucket_length", F.array_min(F.filter(bounds, lambda b: b >= F.col("length"))))
             .withColumn("shard", shard.cast("int")))
    before = Window.partitionBy("bucket_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy("bucket_length", "shard").count()
              .select("bucket_length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begins")))
    within = F.row_number().over(Window.partitionBy("bucket_length", "shard").orderBy("row")) - 1
    # begins has at most buckets x shards rows.
    return (dealt.withColumn("within", within).join(F.broadcast(begins), ["bucket_length", "shard"])
            .withColumn("per_batch", F.greatest(F.lit(batch_tokens) / F.col("bucket_length"), F.lit(1)).cast("long"))
            .select("doc_id", "start", "length", "bucket_length",
                    F.floor((F.col("begins") + F.col("within")) / F.col("per_batch")).alias("batch"),
                    *([] if order is None else [F.col("row").alias("place")])))
