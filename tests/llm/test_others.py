"""Vector, URL and archive operators and the pipeline, on small rows with odd ones among them."""

from __future__ import annotations

import importlib.util
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import fixity, lattice, linking, topk
from shopflow.llm.queries import URL_RULES
from shopflow.llm.url_templates import Rule, judge_urls


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in tight groups, with equal ones."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    made = centres[rng.integers(30, size=240)] + rng.normal(size=(240, 16)) * 0.07
    made[100:110] = made[0]
    return [(i, [float(x) for x in v.astype(np.float32)], int(i % 2)) for i, v in enumerate(made)]


ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] + [1.0] * 15, 0), (904, [float("nan")] * 16, 0),
       (905, [float("inf")] * 16, 0), (906, [1.0] * 16, None), (907, [1.0, 2.0], 1), (None, [3.0, -1.0], 1)]


@pytest.mark.parametrize("block", [2000, 4])
def test_near_duplicates(spark, vectors, block):
    table = spark.createDataFrame(vectors + ODD, "vec_id long, embedding array<float>, label int").withColumn("node", F.lit("x"))
    found = {r.vec_id: r for r in lattice.near_duplicates(table, block=block).collect()}
    unit = np.array([v[1] for v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([v[2] for v in vectors])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    counts = np.array([found[i].n_links for i in range(len(unit))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.98 * linked.sum() > 0
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in range(len(unit)))
    assert len(found) == len(vectors) + len(ODD) and all(found[o[0]].n_links == 0 and found[o[0]].kept for o in ODD)
    assert lattice.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 4])
def test_links_in_loose_and_dense_groups(spark, block):
    """A long chain, in which neighbours share up to two keys, and copies that share three keys."""
    keys = [(i, k) for i in range(100) for k in (i, i + 1, i + 2)] + [(i, k) for i in range(200, 220) for k in (-1, -2, -3)]
    groups = linking.candidate_groups(spark.createDataFrame(keys, "node long, key long"))
    sizes = Counter(r.group for r in groups.collect())
    assert max(sizes.values()) == 20 and sizes.total() < 320
    item = F.col("node").cast("string").cast("binary")
    members = linking.with_parts(groups, F.count("*") / block).select("node", F.lit(1).cast("long").alias("copies"), "places", item.alias("item"))

    def close(items: list[bytes]) -> np.ndarray:
        at = np.array([int(i) for i in items])
        return np.abs(at[:, None] - at) <= 2
    found = linking.links_in_blocks(members, close).groupBy("node").agg(F.sum("links").alias("links")).collect()
    nodes = [*range(100), *range(200, 220)]
    assert {r.node: r.links for r in found} == {i: sum(0 < abs(i - j) <= 2 for j in nodes) for i in nodes}


def test_top_k_is_exact(spark, vectors):
    codes = [(i, [int(x * 10) for x in v]) for i, v, _ in vectors]  # coarse, so scores tie
    table = spark.createDataFrame(codes + [codes[3], (None, [1] * 16), (901, None), (902, [None] * 16), (903, [5])], "vec_id long, codes array<long>")
    found = topk.top_k(table.where("vec_id % 50 = 0"), table, k=7, query_block=2, block=50).collect()
    expected = []
    for i, q in codes[::50]:
        scores = sorted((-sum(a * b for a, b in zip(q, c)), j) for j, c in codes if j != i)[:7]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk.top_k(table.limit(0), table).count() == 0


@pytest.mark.parametrize("noise, most", [(0.15, 0.3), (1.0, 1.0)])
def test_top_k_stops_early_among_groups(monkeypatch, noise, most):
    """Vectors in groups are mostly left unscored; without clear groups the result is exact too."""
    rng, scored, products = np.random.default_rng(5), [], topk._products
    monkeypatch.setattr(topk, "_products", lambda q, r: scored.append(len(q) * len(r) if len(r) > 1 else 0) or products(q, r))
    made = rng.normal(size=(20, 64))[rng.integers(20, size=4000)] + noise * rng.normal(size=(4000, 64))
    rows = np.floor(1024 * made / np.linalg.norm(made, axis=1)[:, None]).astype(np.int64)
    ids = rng.permutation(4000)
    found = topk.threshold_search(ids[:100], rows[:100], ids, rows, 10)
    for i, (best, scores) in enumerate(found):
        all_scores = rows @ rows[i]
        order = [j for j in np.lexsort((ids, -all_scores)) if j != i][:10]
        assert best.tolist() == ids[order].tolist() and scores.tolist() == all_scores[order].tolist()
    assert sum(scored) <= most * 100 * 4000


def test_url_rules_and_templates(spark):
    """Made-up URLs: one host hides spam under /offers, where some addresses are known."""
    urls = ["http://a.NET/x", "https://sub.example.net/en/1", "ftp://example.com/de/1?q", "http://example.comm/de/1", "http://net?x", None, "no address",
            *(f"http://shop.org/offers/bad/{i}" for i in range(40)), *(f"http://shop.org/offers/new/{i}" for i in range(3)),
            *(f"http://shop.org/help/{i}" for i in range(40))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("z"))
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("shop.org", "/offers/bad/1", "block")]
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("a.net", "/x", "net/", "block"), ("sub.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/1", "example.com/de/", "block"),
        ("example.comm", "/de/1", None, "allow"), ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert len(found) == len(urls)
    assert {found[i].verdict for i in range(7, 47)} == {"block"} and {found[i].verdict for i in range(50, 90)} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def _templates(paths: list[list[str]], least_z: float) -> list[str]:
    """Templates of one host's paths, with every branch compared with its siblings in full."""
    def shape(path: list[str], level: int) -> tuple:
        return len(path) - level - 1, path[level + 1:level + 2] == ["*"]

    def name(path: list[str], level: int) -> str:
        branches = {}
        for p in paths:
            if len(p) > level and p[:level] == path[:level] and p[level] != "*":
                branches.setdefault(p[level], Counter())[shape(p, level)] += 1
        if path[level] == "*":
            return "*"
        kinds = {b: min(c, key=lambda s: (-c[s], s)) for b, c in branches.items()}
        kind, mine = kinds[path[level]], branches[path[level]]
        rest = sum((c for b, c in branches.items() if kinds[b] == kind and b != path[level]), Counter())
        n, m, free = mine.total(), rest.total(), len(mine | rest) - 1
        distance = sum((np.sqrt(mine[s] / n) - np.sqrt(rest[s] / max(m, 1))) ** 2 for s in mine | rest)
        apart = m and distance > 0.2 and 4 * n * m / (n + m) * distance > free + least_z * np.sqrt(2 * free)
        return path[level] if apart else f"*{2 * kind[0] + kind[1]}"
    return ["".join("/" + name(p, i) for i in range(len(p))) for p in paths]


def test_templates_equal_those_of_full_comparison(spark):
    """Made-up paths of a site whose sections differ in shape, some of them deep."""
    rng = np.random.default_rng(5)
    kinds = [["en", "*"], ["de", "*"], ["fr", "*"], ["shop", "cart", "*"], ["shop", "list", "all", "new"], ["a", "b", "c", "d", "e", "*"],
             ["a", "b", "c", "d", "f", "g"], ["about"], [],
             ["fr", "*"], ["de", "*"]]
    paths = [kinds[i] for i in rng.integers(len(kinds), size=460)] + [["news", "*"]] * 24 + [["news", "*", "*"]] * 16 + [["x"] * 3000]
    urls = ["http://h/" + "/".join("7" if s == "*" else s for s in p) for p in paths]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).orderBy("page_id").collect()
    expected = _templates(paths[:-1], 5.0)
    assert [r.template for r in found[:-1]] == expected and found[-1].template.count("/") == 3000
    assert {t for t, p in zip(expected, paths) if p[:1] in (["en"], ["de"], ["fr"])} == {"/*3/*"} and "/news/*/*" in expected


def test_labels_carry_over_to_pages_of_the_same_kind(spark):
    """Made-up sites: rules block one language of the first and allow one of the second."""
    urls = [f"http://{host}/{part}/{i}" for host in ("spam.example.com", "good.org") for part in ("de", "en", "fr") for i in range(20)]
    urls += [f"http://spam.example.com/help/topics/{t}/{i}" for t in ("pay", "mail") for i in range(20)]
    pages = spark.createDataFrame([(u, u) for u in urls], "page_id string, url string")
    found = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert all((r.verdict == "block") == ("spam" in u and "help" not in u) for u, r in found.items()) and len(found) == len(urls)
    assert found["http://spam.example.com/en/3"].rule is None


def test_fixity_audit_finds_every_difference(spark):
    """Made-up records; the second replica has one altered, one missing and one repeated."""
    rows = [(f"f{i % 3}", i * 7000, f"record {i}".encode()) for i in range(300)] + [(None, 5, b"x"), ("f0", None, None), ("f0", None, b"")]
    other = [r for r in rows if r[1] != 70_000]
    other[4] = (*other[4][:2], b"damaged")
    other.append(other[20])
    schema = "archive string, offset long, record binary"
    first, second = (fixity.merkle_tree(spark.createDataFrame(r, schema)) for r in (rows, other))
    assert fixity.audit(first, first).count() == 0
    found = Counter((r.archive, r.offset, r.finding) for r in fixity.audit(first, second).collect())
    assert found == Counter([(*other[4][:2], "changed"), ("f1", 70_000, "missing"), (*other[20][:2], "changed")])
    none = fixity.merkle_tree(spark.createDataFrame([], schema))
    assert fixity.audit(none, none).count() == 0 and {r.finding for r in fixity.audit(none, first).collect()} == {"extra"}


def test_pipeline_stages_on_odd_rows(spark, scratch):
    """Made-up documents with null columns, repeated rows and an extra column."""
    path = Path(__file__).parents[2] / "corpus_pipeline.py"
    spec = importlib.util.spec_from_file_location("corpus_pipeline", path)
    pipeline = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(pipeline)
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "en", "a", 5, 1), (2, text + " more", "en", "b", 5, 1), (3, None, None, None, None, None), (None, "short", "en", None, 0, 2),
            (4, "", "en", "a", 0, 3), (5, "another text", "en", "b", 3, 4), (5, "another text", "en", "b", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, place int")
    spark.createDataFrame([(1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for start in (docs, docs.limit(0)):
        now = start
        for i, (_, stage) in enumerate(pipeline.STAGES):
            now = stage(spark, now, scratch)
            if i < 4:
                assert now.columns == docs.columns
            if i == 1 and start is docs:
                assert Counter(r.doc_id for r in now.collect()) == Counter([1, 3, None, 4, 5])
        assert (now.count() > 0) == (start is docs)
