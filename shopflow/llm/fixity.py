"""Audit archive replicas with Merkle trees over record offsets.

Records hash into the places where they start; places, in offset order, hash into ranges of
64 KiB, and these, 64 at a time, into ever wider ranges up to one root per archive file. Two
replicas are compared root by root, and only mismatching branches are followed down, to the
exact records that differ. Trees are built where the data lies; only hashes meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

RANGE_BYTES, FANOUT, LEVELS = 1 << 16, 64, 4


def _parent(level: int) -> Column:
    return F.floor(F.col("id") / (RANGE_BYTES if level == 0 else FANOUT))


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees over ``records`` (archive, offset, record), from places to roots,
    as tables (archive, parent, id, digest).

    Records of one place, be they many, are one unordered set. A null offset is a place of its
    own, a null record hashes apart from an empty one, and a null archive is an archive. Other
    columns are ignored.
    """
    record = F.coalesce(F.sha2("record", 256), F.lit("null"))
    # Sums of two 64-bit hashes combine before the shuffle.
    level = (records.select("archive", F.col("offset").cast("long").alias("id"), record.alias("record"))
             .groupBy("archive", "id").agg(F.count("*").alias("n"), *(
                 F.sum(F.xxhash64("record", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in range(2)))
             .select("archive", _parent(0).alias("parent"), "id",
                     F.sha2(F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("null")), "n", "sum0", "sum1"), 256).alias("digest")))
    levels = [stored(level, "fixity-places")]
    for depth in range(1, LEVELS + 1):
        # A range has at most RANGE_BYTES places, a wider one FANOUT ranges.
        children = F.array_sort(F.collect_list(F.struct("id", "digest")))
        up = (levels[-1].groupBy("archive", F.col("parent").alias("id")).agg(F.sha2(F.array_join(children["digest"], ""), 256).alias("digest"))
              .select("archive", (_parent(depth) if depth < LEVELS else F.lit(0)).cast("long").alias("parent"), "id", "digest"))
        levels.append(stored(up, "fixity-ranges"))
    roots = levels[-1].groupBy("archive").agg(F.array_sort(F.collect_list(F.struct("id", "digest"))).alias("children"))
    return [*levels, roots.select("archive", F.lit(None).cast("long").alias("parent"), F.lit(0).cast("long").alias("id"),
                                  F.sha2(F.array_join(F.col("children")["digest"], ""), 256).alias("digest"))]


def audit(first: list[DataFrame], second: list[DataFrame]) -> DataFrame:
    """Where two replicas differ, from their trees: one row per place of records with archive,
    offset, finding (changed, missing from the second, or extra in it) and both digests. Equal
    replicas give no rows."""
    differing = None
    for a, b in zip(reversed(first), reversed(second)):
        both = a.withColumn("side", F.lit(0)).union(b.withColumn("side", F.lit(1)))
        if differing is not None:
            branch = differing.select(F.col("archive").alias("in_archive"), F.col("id").alias("in_id")).distinct()
            both = both.join(branch, F.col("archive").eqNullSafe(F.col("in_archive")) & F.col("parent").eqNullSafe(F.col("in_id")), "left_semi")
        differing = stored(both.groupBy("archive", "id").agg(
            F.max(F.when(F.col("side") == 0, F.col("digest"))).alias("first_digest"),
            F.max(F.when(F.col("side") == 1, F.col("digest"))).alias("second_digest"))
            .where(~F.col("first_digest").eqNullSafe(F.col("second_digest"))), "fixity-differing")
    finding = F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "extra").otherwise("changed")
    return differing.select("archive", F.col("id").alias("offset"), finding.alias("finding"), "first_digest", "second_digest")
