"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight schedule over the run: a piecewise linear function of time from
0 to 1. The integral of a schedule is the source's weight in the whole mix, and its running
integral is the source's cumulative demand for words. Documents of a source stand in a
hashed order along a line as long as the source; the demand curve, inverted at a document's
place on that line, gives the time at which training reads it. A source in more demand than
it has words is read again from the start of its line, up to ``max_repeats`` times.

The line is known from a histogram: word counts in 1,024 hash ranges of each source. So one
map-side combined aggregate is the only shuffle of the input, however large a source is, and
a source's share misses its target by about one document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 1024
#: Sources whose plans are broadcast, at about 10 KB each; a mix of more is a plain join.
BROADCAST_SOURCES = 5_000

#: (time, weight) points, from time 0 to time 1.
Schedule = Sequence[tuple[float, float]]

_PLAN = ("source string, source_size long, target double, line array<double>, "
         "demand array<struct<low:double,high:double,time:double,span:double,w0:double,w1:double>>")


class Share(NamedTuple):
    size: float
    weight: float


def demand(schedule: Schedule) -> list[tuple[float, ...]]:
    """The running integral of a schedule, one entry per linear piece."""
    pieces, total = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        area = (t1 - t0) * (w0 + w1) / 2
        if area > 0:
            pieces.append((total, total + area, float(t0), float(t1 - t0), float(w0), float(w1)))
            total += area
    return pieces


def targets(shares: Sequence[Share], max_repeats: float = 3.0) -> list[float]:
    """Words to take from each source: all sizes together, shared by weight. A target stops
    at ``max_repeats`` times the source's size and the excess is shared again by weight."""
    total, limits = sum(s.size for s in shares), [max_repeats * s.size for s in shares]
    # Sources reach their limits in the order of limit / weight.
    order = sorted((i for i, s in enumerate(shares) if s.weight > 0),
                   key=lambda i: limits[i] / shares[i].weight)
    out, weight = [0.0] * len(shares), math.fsum(s.weight for s in shares)
    for i in order:
        out[i] = min(limits[i], total * shares[i].weight / weight)
        total, weight = total - out[i], weight - shares[i].weight
    return out


def _training_time(share: Column) -> Column:
    """When the source's cumulative demand reaches ``share`` of its whole."""
    area = share * F.element_at("demand", -1)["high"]
    piece = F.coalesce(F.get(F.filter("demand", lambda p: p["high"] > area), F.lit(0)),
                       F.element_at("demand", -1))
    rest = area - piece["low"]
    slope = (piece["w1"] - piece["w0"]) / piece["span"]
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * rest * slope, F.lit(0.0)))
    return piece["time"] + F.when(rest <= 0, 0.0).otherwise(2 * rest / (piece["w0"] + root))


def plan_mix(docs: DataFrame, schedules: Sequence[Schedule] | Mapping[str | None, Schedule],
             max_repeats: float = 3.0) -> DataFrame:
    """Add to every document what the mix takes of it.

    ``docs`` has doc_id, source and text; its columns come back in the struct ``document``,
    so no name can clash. ``schedules`` maps sources to schedules, or lists schedules that the
    sources take in turn, by code point, null last. Added columns: size (words; 0 for a null
    text), source_size, target, taken (words, repeats counted) and positions (a training time
    for each time the document is read; empty if it is left out). Equal rows are treated
    alike. No documents give no rows. The order of rows is not set.
    """
    spark = docs.sparkSession
    place = F.xxhash64("document.doc_id", "document.text")
    rows = (docs.select(F.struct("*").alias("document"))
            .withColumn("size", F.coalesce(F.regexp_count("document.text", F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("bucket", F.shiftrightunsigned(place, 54).cast("int"))
            .withColumn("within", F.shiftrightunsigned(place, 11).bitwiseAND(F.lit((1 << 43) - 1)) / float(1 << 43)))
    histogram = (rows.groupBy(F.col("document.source").alias("source"), "bucket").agg(F.sum("size").alias("size"))
                 .groupBy("source").agg(F.collect_list(F.struct("bucket", "size")).alias("sizes")))
    # One row per source of the mix, with at most RANGES numbers.
    found = sorted(histogram.toLocalIterator(), key=lambda r: (r.source is None, r.source or ""))
    plans = [demand(schedules[r.source] if isinstance(schedules, Mapping) else schedules[i % len(schedules)])
             for i, r in enumerate(found)]
    lines = []
    for r in found:
        sizes, line = dict(r.sizes), [0.0]
        for bucket in range(RANGES):
            line.append(line[-1] + sizes.get(bucket, 0))
        lines.append(line)
    wanted = targets([Share(line[-1], plan[-1][1] if plan else 0.0) for line, plan in zip(lines, plans)], max_repeats)
    plan = spark.createDataFrame(
        [(r.source, int(line[-1]), target, line, pieces)
         for r, line, target, pieces in zip(found, lines, wanted, plans)], _PLAN)
    if len(found) <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    before, after = F.get("line", F.col("bucket")), F.get("line", F.col("bucket") + 1)
    length = F.greatest(F.col("source_size"), F.lit(1))
    readings = F.ceil((F.col("target") - F.col("offset")) / length)
    times = F.transform(F.sequence(F.lit(0), F.col("readings") - 1),
                        lambda n: _training_time((n * length + F.col("offset")) / F.col("target")))
    return (rows.join(plan, rows["document.source"].eqNullSafe(plan["source"]))
            .withColumn("offset", before + F.col("within") * (after - before))
            .withColumn("readings", F.greatest(readings, F.lit(0)).cast("int"))
            .select("document", "size", "source_size", "target", (F.col("readings") * F.col("size")).alias("taken"),
                    F.when(F.col("readings") > 0, times).otherwise(F.array().cast("array<double>")).alias("positions")))


def mix(docs: DataFrame, schedules: Sequence[Schedule] | Mapping[str | None, Schedule],
        max_repeats: float = 3.0) -> DataFrame:
    """The documents in training order: each row as often as the mix reads it, range-sorted
    by training time. Same columns as ``docs``; edge cases as in ``plan_mix``."""
    return (plan_mix(docs, schedules, max_repeats)
            .select("document", F.explode("positions").alias("position"))
            .orderBy("position", F.xxhash64("document.doc_id")).select("document.*"))
