"""Search, packing, encoding and the dataset manifest against plain versions, on small rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopflow.llm import encoding, fitting, manifest, search, toxicity
from shopflow.llm.words import text_slices

SCHEMA = "doc_id long, text string, source string, index string, n long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few terms, so that scores tie, with odd rows among them."""
    rng = random.Random(11)
    terms = ["a", "the", "Of", "ñu", "x1", "rare", "word", "café"]
    out = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(terms, weights=[9, 9, 5, 3, 2, 1, 1, 1], k=rng.randint(1, 40))), f"s{i % 3}", "", 1)
           for i in range(150)]
    out += [(900, None, None, None, None), (901, "", "s1", None, 2), (902, " -- ", None, "x", 3), (None, "rare word", "s0", "", 4),
            (903, "rare " * 3000, "only", "", 5)]
    return out + [out[4], out[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def terms_of(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))


@pytest.mark.parametrize("at_once", [1000, 2])
def test_search_finds_the_best_documents(spark, docs, rows, nothing, at_once):
    held = [(r[0], terms_of(r[1])) for r in rows]
    held = [(i, t) for i, t in held if t]
    n, total = len(held), sum(t.total() for _, t in held)
    having = Counter(t for _, terms in held for t in terms)
    queries = [(1, "The rare WORD, the word"), (2, "ñu café"), (3, "unknown"), (4, None), (5, "a the of x1"), (5, "a the of x1"), (None, "x1")]
    expected = []
    for item, text in set(queries):
        scored = []
        for i, terms in held:
            m = 75 + 25 * terms.total() * n // total
            scored.append((-sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                                for t, k in terms_of(text).items()), i is None, i))
        expected += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:7], 1) if s < 0]
    wanted = spark.createDataFrame(queries, "item_id long, text string")
    found = search.search(docs, wanted, k=7, queries_at_once=at_once)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert search.search(nothing, wanted).count() == 0
    assert search.search(docs, wanted.limit(0)).count() == 0


def test_search_leaves_hopeless_groups_unscored(monkeypatch):
    """Documents that hold only common terms are never scored once better ones are found."""
    table = np.zeros((5000, 13), dtype=np.int32)
    for i in range(12):
        table[:, i] = np.arange(5000) >> i & 1
    table[:30, 12] = 1
    scored, gain = [], search._gain
    monkeypatch.setattr(search, "_gain", lambda count, length: scored.append(len(count) if count.ndim == 2 else 0) or gain(count, length))
    query = search._Query(np.arange(13), np.array([1] * 12 + [5000]))
    rows, _ = search._best(query, table, np.full(5000, 100), np.arange(5000), 20, 1)
    assert set(rows) <= set(range(30)) and sum(scored) < 500


@pytest.mark.parametrize("file, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
@pytest.mark.parametrize("slice_bytes", [50, 1 << 18])
def test_encoding_equals_plain_calls(file, spaces, slice_bytes, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(encoding, "_SLICE_BYTES", slice_bytes)
    rng = random.Random(slice_bytes)
    parts = ["a", "The", "the", "WORD", " ", " ", "  ", "\n", "\t", " ", " ", "\u0085", "'s", "'", "'LL", "1", "23", "é", "É", "Σ", "中",
             "—", "...", ",", "(", ")", "<|endoftext|>", "<|ENDOFTEXT|>", "\x00", "\x1c", "😀", "_", "-", "$", "ſ", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + [None, "", " ", "x" * 500]
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    plain = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    found = [part.tolist() for *_, ids, sizes in encoding.TextEncoder(path, spaces).encode(pa.array(texts), 7)
             for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [e.ids + [7] for e in plain]


def test_slices_of_long_texts_join_again():
    texts = ["short", None, "many words " * 50, "x" * 300 + " y", "", "end"]
    found = defaultdict(bytes)
    for i, j, _, data, bounds in text_slices(pa.array(texts), 64):
        assert len(data) <= 64 or b"x" * 200 in data.tobytes()
        for k in range(i, j):
            found[k] += data[bounds[k - i]:bounds[k - i + 1]].tobytes()
    assert [found[k].decode() for k in range(len(texts))] == [t or "" for t in texts]


def test_packing_keeps_every_token_in_few_sequences(docs, rows, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = fitting.pack_sequences(docs, path, end_id=2, capacity=64).collect()
    sequences, texts = defaultdict(list), Counter()
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[tuple(r)[:5]] += 1
    expected = Counter()
    for row in rows:
        ids = plain.encode(row[1] or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[row[0], piece, a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())] += 1
    assert texts == expected
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 64) + 1
    assert fitting.pack_sequences(nothing, path, end_id=2).count() == 0


def fewest(sizes: tuple[int, ...], capacity: int) -> int:
    """The fewest bins, by trying every place for each size."""
    best = len(sizes)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] >= sizes[i] and bins[b] not in bins[:b]:
                place(i + 1, [*bins[:b], bins[b] - sizes[i], *bins[b + 1:]])
        place(i + 1, [*bins, capacity - sizes[i]])
    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng, reduced = random.Random(2), 0
    for _ in range(300):
        capacity = rng.choice([10, 15, 20])
        sizes = tuple(sorted((rng.randint(rng.choice([1, 3, 4]), capacity) for _ in range(rng.randint(1, 9))), reverse=True))
        left = np.bincount(sizes, minlength=capacity + 1)
        fixed = fitting.reduce_dominated(left, capacity)
        used = Counter(s for found, copies in fixed for s in found for _ in range(copies))
        assert all(sum(found) <= capacity for found, _ in fixed)
        assert used + Counter({s: int(n) for s, n in enumerate(left) if n}) == Counter(sizes)
        rest = tuple(np.repeat(np.arange(capacity + 1), left)[::-1].tolist())
        assert sum(copies for _, copies in fixed) + fewest(rest, capacity) == fewest(sizes, capacity), (capacity, sizes)
        reduced += bool(fixed)
    assert reduced > 200


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf the siblings left and right of it, from the bottom up."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes, places = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in places]
    return nodes[0], paths


def test_manifest_proves_every_row(spark, nothing):
    # Trees of height 0 to 6, so that some end at, below and above a stored level.
    sizes = {None: 1, "": 2, "b": 81, "ä": 82, "hot": 300}
    rows = [(i, f"text\n{i}", source, None, None) for source, n in sizes.items() for i in range(n)]
    rows += [(None, None, "b", "x", 1), (5, "text\n5", "b", None, None)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    proofs = manifest.manifest_proofs(docs, "source", ["doc_id"], manifest.row_digest("doc_id", "text"), F.struct("doc_id", "source"))
    found = proofs.select("row.*", "leaf", "subroot", "root", "path", manifest.folded(F.col("leaf"), F.col("path")).alias("again"),
                          manifest.folded(F.lit("0" * 64), F.col("path")).alias("other"), manifest.proof_digest(F.col("path")).alias("proof")).collect()
    leaves = defaultdict(list)
    for doc_id, text, source, *_ in rows:
        field = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)]
        leaves[source].append((doc_id is not None, doc_id or 0, digest(*field)))
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(leaves[s])]) for s in sources]
    root, tops = plain_tree([r for r, _ in trees])
    expected = Counter((s, leaf, subroot, root, tuple(path + top), digest(*(x for level in path + top for x in level)))
                       for s, (subroot, paths), top in zip(sources, trees, tops)
                       for (*_, leaf), path in zip(sorted(leaves[s]), paths))
    assert Counter((r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path)), r.proof) for r in found) == expected
    assert all(r.again == root and r.other != root for r in found)
    assert manifest.manifest_proofs(nothing, "source", ["doc_id"], F.lit("x"), F.lit(1)).count() == 0


def test_segment_search_is_linear():
    """Descending totals used to make every search walk over all earlier segments."""
    before = [-2.0 * i for i in range(200_000)]
    start = time.process_time()
    assert len(toxicity.maximal_segments(before, [b + 1 for b in before])) == 200_000
    assert time.process_time() - start < 2


def test_toxic_passages_of_long_texts(monkeypatch):
    words = toxicity.Words(np.frombuffer(b"vile", dtype=np.uint8), np.array([0, 4]))
    model = toxicity.ToxicityModel(words.hash, np.array([3.0]), -0.5, 1.0, 1.0, 0.0, 1.0)
    texts = pa.array(["fine " * 30 + "vile " * 9 + "fine " * 30, None, "vile"])
    whole = list(toxicity._evidence(texts, model))
    monkeypatch.setattr(toxicity, "text_slices", lambda texts, **options: text_slices(texts, 20, **options))
    assert list(toxicity._evidence(texts, model)) == whole
    assert whole[0][1] == [{"first": 30, "last": 38, "score": 27.0}]
