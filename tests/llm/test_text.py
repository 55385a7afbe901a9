"""Text operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import jaccard, mixing, packing, queries, repeats, token_index, toxicity
from shopflow.llm.tables import sorted_place

SCHEMA = "doc_id long, text string, source string, place int, size string, key string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, shared passages, repeats within a text, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "ñandú", " x"]
    passage = rng.choices(vocabulary, k=60)
    texts = [rng.choices(vocabulary, k=rng.randint(1, 200)) for _ in range(40)]
    texts += [t[:50] + passage + t[50:] for t in texts[:6]]
    texts += [[*t[:-1], "changed"] for t in texts[:12]] + [["the"] * 90, ["a", "b"] * 40, ["few", "words"], ["few", "words"]]
    out = [(i, rng.choice([" ", "\n", " \t"]).join(t), f"s{i % 3}", 1, "x", "y") for i, t in enumerate(texts)]
    out += [(900, None, None, None, None, None), (901, "", "s1", None, None, None), (902, " \n ", None, 1, "", ""),
            (None, " ".join(texts[3]), "s0", 1, "", ""), (None, "only here and nowhere else", None, 1, "", "")]
    return out + [out[2], out[2]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents(docs, rows, nothing):
    sets = []
    for row in rows:
        w = words(row[1])
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    links = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) / len(a | b or {0}) >= 0.8} for i, a in enumerate(sets)]

    def reached(i):
        found, front = {i}, [i]
        while front:
            front = [j for k in front for j in links[k] if j not in found and not found.add(j)]
        return found
    expected = Counter((r[0], min((rows[j][0] for j in reached(i) if rows[j][0] is not None), default=None), len(links[i]))
                       for i, r in enumerate(rows))
    for block in (1000, 3):  # also with groups that span blocks
        found = jaccard.similar_documents(docs, block_sets=block).collect()
        assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == expected
    assert jaccard.similar_documents(nothing).count() == 0


def test_bands_reach_the_recall():
    bands, rows = jaccard.banding(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995


@pytest.mark.parametrize("group_segments", [20_000, 1])
def test_remove_repeats(docs, rows, nothing, group_segments):
    texts = [words(r[1]) for r in rows]
    windows = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for row, w in zip(rows, texts):
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if windows[tuple(w[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        expected[row[0], len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k), row[2]] += 1
    found = repeats.remove_repeats(docs, group_segments=group_segments).select("document.*", "kept.*").toDF(
        *docs.columns, "n_words", "n_removed", "kept")
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept, r.source) for r in found.collect()) == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_mix_meets_targets(docs, rows, nothing):
    schedules = [[(0, 1.5), (1, 0.5)], [(0, 2), (1, 2)], [(0, 2), (1, 4)]]
    plan = mixing.plan_mix(docs, schedules).collect()
    assert len(plan) == len(rows)
    sizes, taken, target, longest = (defaultdict(int) for _ in range(4))
    for r in plan:
        source = r.document.source
        assert r.size == len(words(r.document.text)) and r.taken == len(r.positions) * r.size <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        sizes[source] += r.size
        taken[source] += r.taken
        target[source], longest[source] = r.target, max(longest[source], 3 * r.size)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(t <= 3 * sizes[s] + 1e-6 and abs(taken[s] - t) <= longest[s] for s, t in target.items())
    assert Counter(tuple(r) for r in mixing.mix(docs, schedules).collect()) == Counter(
        tuple(r.document) for r in plan for _ in r.positions)
    assert mixing.plan_mix(nothing, schedules).count() == 0


def test_excess_over_the_limit_is_shared_again():
    shares = [mixing.Share(10, 5), mixing.Share(100, 1), mixing.Share(90, 1)]
    assert mixing.targets(shares) == pytest.approx([30, 85, 85])


def test_training_time_inverts_demand(spark):
    """A source whose weight grows from 0 is read, at time t, up to t squared of its demand."""
    docs = spark.range(400).selectExpr("id as doc_id", "'s' as source", "'one two' as text")
    times = sorted(r.positions[0] for r in mixing.plan_mix(docs, [[(0, 0), (1, 2)]]).collect())
    assert max(abs(t * t - i / 400) for i, t in enumerate(times)) < 0.01


def test_bucket_lengths_are_optimal():
    counts = {1: 9, 2: 4, 5: 7, 6: 1, 9: 3, 14: 2}

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in counts.items())
    import itertools
    best = min(padding((*some, 14)) for some in itertools.combinations([1, 2, 5, 6, 9], 2))
    assert padding(packing.bucket_lengths(counts, 3)) == best
    assert packing.bucket_lengths({}, 3) == [] and packing.bucket_lengths(counts, 99) == sorted(counts)


def test_pack_keeps_every_token(docs, rows, nothing):
    length = F.regexp_count("text", F.lit(mixing.WORD)) + 1
    pieces = packing.pack(docs, length, max_length=64, buckets=3, batch_tokens=256).collect()
    assert sum(p.length for p in pieces) == sum(len(words(r[1])) + 1 for r in rows)
    batches = defaultdict(list)
    for p in pieces:
        assert p.length <= p.bucket_length <= 64
        batches[p.bucket_length].append(p.batch)
    for bucket, numbers in batches.items():
        sizes = [n for _, n in sorted(Counter(numbers).items())]
        assert sorted(set(numbers)) == list(range(len(sizes))) and set(sizes[:-1]) <= {256 // bucket} and sizes[-1] <= 256 // bucket
    assert packing.pack(nothing, length).count() == 0


def test_pack_keeps_the_order(spark, scratch):
    """Later files are larger, so that they are read first."""
    (spark.range(600).repartitionByRange(5, F.sqrt("id")).sortWithinPartitions("id")
     .selectExpr("id as doc_id", "repeat('x', int(id)) as text").write.parquet(f"{scratch}/sorted"))
    docs = spark.read.parquet(f"{scratch}/sorted")
    pieces = packing.pack(docs, F.col("doc_id") % 7 * 9, max_length=40, buckets=3, batch_tokens=200, order=sorted_place(docs)).collect()
    pieces.sort(key=lambda p: p.place)
    assert [(p.doc_id, p.start) for p in pieces] == [(i, s) for i in range(600) for s in range(0, max(i % 7 * 9, 1), 40)]
    for bucket in {p.bucket_length for p in pieces}:
        batches = [p.batch for p in pieces if p.bucket_length == bucket]
        assert batches == [i // (200 // bucket) for i in range(len(batches))]


def test_length_buckets_count_tokens(spark, docs, rows, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = Counter()
    for piece in queries.length_buckets(spark, scratch).collect():
        assert piece.start == 0
        found[piece.doc_id, piece.length] += 1
    assert found == Counter((r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1) for r in rows)


def test_token_index_round_trip(spark, docs, rows, nothing, scratch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    # Made-up texts that hold markers of the vocabulary.
    marked = [(910, "a <|endoftext|> b", "s1", 1, "", ""), (911, "a<|endoftext|><|startoftext|>B <|END|>", "s1", 1, "", "")]
    rows, docs = rows + marked, docs.union(spark.createDataFrame(marked, SCHEMA))
    token_index.write_token_index(docs, f"{scratch}/index", file, end_id=2, shard_tokens=500)
    found = token_index.read_token_index(spark, f"{scratch}/index").orderBy("start").collect()
    expected = Counter()
    for row in rows:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        expected[row[0], len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    token_index.write_token_index(nothing, f"{scratch}/none", file, end_id=2)
    assert token_index.read_token_index(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("ids", [[], [0], [7, 0, 7, 65535, 3, 7], list(np.random.default_rng(3).integers(0, 50, 1500))])
def test_wavelet_matrix(ids):
    matrix = token_index.WaveletMatrix.from_bytes(token_index.WaveletMatrix.build(np.array(ids, dtype=np.uint32)).to_bytes())
    assert matrix.decode().tolist() == [int(i) for i in ids]
    assert all(matrix.access(i) == ids[i] for i in range(0, len(ids), 97))
    for token in (0, 7, 40, 70_000):
        places = [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == len(places) and matrix.count(token, len(ids) // 2) == sum(p < len(ids) // 2 for p in places)
        assert [matrix.select(token, n) for n in range(len(places) + 1)][:3] == [*places, -1][:3]


def test_maximal_segments():
    """As defined: of disjoint segments, the best first, then the best of what is left and right of it."""
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) for _ in range(rng.randint(1, 14))]

        def best(a, b):
            top = max(((sum(scores[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if top[0] <= 0:
                return []
            i, j = -top[2], -top[2] - top[1]
            return [*best(a, i), top[0], *best(j, b)]
        total = np.concatenate([[0], np.cumsum(scores)]).tolist()
        positive = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments([total[i] for i in positive], [total[i + 1] for i in positive])
        assert sum(s for _, _, s in found) == sum(best(0, len(scores)))


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    """Made-up texts in which 'vile' and 'foul' mark the toxic ones."""
    rng = random.Random(4)
    made = []
    for i in range(600):
        w = rng.choices([f"w{j}" for j in range(200)], k=rng.randint(20, 80))
        if i % 4 == 0:
            for _ in range(3):
                w.insert(rng.randrange(len(w)), rng.choice(["Vile,", "foul"]))
        made.append((i, " ".join(w), int(i % 4 == 0)))
    texts = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(texts.drop("toxic"), texts.where("doc_id < 400").select("doc_id", "toxic"))
    scored = texts.where("doc_id >= 400").select("toxic", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert sum((r.t.score >= 0.5) == r.toxic for r in scored) >= 0.97 * len(scored)
    assert all(r.t.passages for r in scored if r.t.score > 0.9)
    odd = docs.select(toxicity.toxicity(model, F.col("text"))["score"].alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in odd)
    none = toxicity.fit_toxicity(nothing, texts.select("doc_id", "toxic"))
    assert docs.select(toxicity.toxicity(none, F.col("text"))["score"].alias("s")).distinct().count() == 1
