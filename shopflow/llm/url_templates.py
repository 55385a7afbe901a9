"""Judge URLs by hand-written rules and, elsewhere, by a tree of path templates.

Each host's paths form a tree. Variable segments (numbers, dates, hashes) become wildcards at
once. Branches of one parent are then sorted by kind, the most common shape of what lies below
them: how deep it goes and whether a name or a value comes next. All branches of a kind merge into
one wildcard, but for those whose shapes as a whole differ clearly and significantly. So each
template stands for pages of one kind, such as the articles in every language. A template is
rejected when its labelled URLs are mostly blocked, smoothed so that a few labels decide nothing.
The URLs that rules judge are the labels; they carry over to the other URLs of their template.

Everything is built-in column expressions. The tree is worked out on distinct paths with counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import stored

#: Segments with a digit, and long ones of hexadecimal digits or dashes.
VARIABLE = r"[0-9]|^[0-9a-fA-F-]{16,}$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the URL's path starts with ``path``."""
    host: str
    path: str
    verdict: str  # "allow" or "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _first_fit(rules: Sequence[Rule], value) -> Column:
    """``value`` of the longest rule that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        out = F.when(fits, value(rule)).otherwise(out)
    return out


def merged_branches(steps: DataFrame, least_z: float, least_gap: float) -> DataFrame:
    """The name in templates of each branch (host, parent, segment) but wildcards, from rows (host,
    parent, segment, shape, n): its segment, or ``*`` and the number of its kind if it merges.

    The squared distance between the square roots of two samples' shares, times four times half the
    harmonic mean of their sizes, is distributed as chi-square where both come from one source.
    """
    branch, kind, n = ["host", "parent", "segment"], ["host", "parent", "kind"], F.sum("n").cast("double")
    shapes = stored(steps.where("segment <> '*'").groupBy(*branch, "shape").agg(n.alias("n")), "url-shapes")
    most = F.max_by("shape", F.struct("n", -F.col("shape")))
    shapes = stored(shapes.join(shapes.groupBy(*branch).agg(n.alias("branch_n"), most.alias("kind")), branch), "url-kinds")
    of_shape = shapes.groupBy(*kind, "shape").agg(n.alias("shape_n"))
    of_kind = of_shape.groupBy(*kind).agg(F.sum("shape_n").alias("kind_n"), (F.count("*") - 1).alias("free"))
    pools = stored(of_shape.join(of_kind, kind), "url-pools")
    others = F.greatest(F.col("kind_n") - F.col("branch_n"), F.lit(1.0))
    overlap = F.sum(F.sqrt(F.col("n") / F.col("branch_n") * (F.col("shape_n") - F.col("n")) / others))
    distance = 8 * F.col("branch_n") * (1 - F.col("branch_n") / F.col("kind_n")) * (1 - F.col("overlap"))
    apart = (F.col("overlap") < 1 - least_gap) & (distance > F.col("free") + least_z * F.sqrt(2 * F.col("free")))
    return (shapes.join(pools, [*kind, "shape"]).groupBy(*branch, "kind", "branch_n", "kind_n", "free").agg(overlap.alias("overlap"))
            .select(*branch, F.when(apart, F.col("segment")).otherwise(F.concat(F.lit("*"), "kind")).alias("name")))


def with_templates(paths: DataFrame, least_z: float, least_gap: float) -> DataFrame:
    """Add a template to distinct paths (path_id, host, segments, n, ...), whatever their depth."""
    along = Window.partitionBy("path_id").orderBy("level")
    step = F.xxhash64("level", "segment")
    steps = stored(
        paths.select("path_id", "host", "n", F.size("segments").alias("depth"), F.posexplode("segments").alias("level", "segment"))
        .select("path_id", "host", "n", "level", "segment",
                F.coalesce(F.bit_xor(step).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("parent"),
                (2 * (F.col("depth") - F.col("level") - 1) + F.coalesce(F.lead("segment").over(along) == "*", F.lit(False)).cast("int")).alias("shape")),
        "url-steps")
    names = stored(merged_branches(steps, least_z, least_gap), "url-branches")
    step = F.struct("level", F.coalesce("name", F.lit("*")).alias("name"))
    whole = (steps.join(names, ["host", "parent", "segment"], "left").groupBy("path_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(step)), lambda s: F.concat(F.lit("/"), s["name"])), "").alias("template")))
    return paths.join(whole, "path_id", "left").withColumn("template", F.coalesce("template", F.lit("")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], least_z: float = 5.0, least_gap: float = 0.1,
               prior: float = 0.2, prior_weight: float = 5.0) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, template
    and purity.

    ``verdict`` is that of the longest fitting rule, else ``block`` where the template's purity, its
    share of blocked URLs among labelled ones smoothed by ``prior_weight`` URLs at ``prior``, is over
    one half. A branch keeps its name if the overlap of its shapes with its kind's, from 0 to 1, is
    more than ``least_gap`` below 1 and that is ``least_z`` deviations more than chance; at 5 or more, a
    single URL never does. Null and malformed URLs have an empty host and path; null ids and repeated
    rows are kept; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("rule", _first_fit(rules, lambda r: r.host + r.path)).withColumn("ruled", _first_fit(rules, lambda r: r.verdict))
            .withColumn("segments", F.transform(segments, lambda s: F.when(F.regexp_like(s, F.lit(VARIABLE)), "*").otherwise(s))))
    paths = stored(urls.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"), F.count_if(F.col("ruled") == "allow").alias("allowed"))
        .withColumn("path_id", F.monotonically_increasing_id()), "url-paths")
    tree = stored(with_templates(paths, least_z, least_gap), "url-templates")
    purity = (F.sum("blocked") + prior * prior_weight) / (F.sum("blocked") + F.sum("allowed") + prior_weight)
    judged = stored(tree.join(tree.groupBy("host", "template").agg(purity.alias("purity")), ["host", "template"])
                    .select("host", "segments", "template", "purity"), "url-judged")
    return (urls.join(judged, ["host", "segments"])
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("purity") > 0.5, "block").otherwise("allow")).alias("verdict"), "template", "purity"))
