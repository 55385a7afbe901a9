"""Find toxic passages and score documents for toxicity.

Words get log-odds between toxic and clean labelled documents, shrunk by a Dirichlet prior that
expects each word as often as in both together. Words that stand out are the model; all others
share one slightly negative score. A linear scan then finds every maximal-scoring segment of a
text: the passages that no extension or cut improves. By extreme-value theory, chance segments
of a clean text of n words reach a score s about K n exp(-lambda s) times, so exp(lambda s) / n,
summed over segments, measures a document whatever its length. A logistic curve, fitted over the
labelled documents' histogram of it, turns that into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import TERMS, Words, text_slices

#: Evidence is kept within these bounds; the lower one is that of a text without segments.
_LEAST, _MOST = -20.0, 60.0


class ToxicityModel(NamedTuple):
    words: np.ndarray        # hashes of the telling words, ascending
    scores: np.ndarray       # their log-odds
    background: float        # the score of any other word
    rate: float              # lambda
    chance: float            # K
    intercept: float
    slope: float


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first item, last item, score), for positive items with
    the running total before and after each; negative scores lie between items."""
    found: list[tuple[int, int, float, float]] = []
    # Segments that later ones may still take in. Each begins lower than the next: one that begins
    # no lower than a later one can't be the nearest that begins lower than anything after it.
    open_: list[int] = []
    for k, (low, high) in enumerate(zip(before, after)):
        first = k
        while True:
            while open_ and found[open_[-1]][2] >= low:
                open_.pop()
            if not open_ or found[open_[-1]][3] >= high:
                break
            j = open_.pop()
            first, low = found[j][0], found[j][2]
            del found[j:]
        open_.append(len(found))
        found.append((first, k, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def _evidence(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, list[dict]]]:
    """Each text's evidence of toxicity and its significant passages, as word positions."""
    if not len(model.words):
        yield from ((_LEAST, []) for _ in range(len(texts)))
        return
    held, length = [], 0  # of a long text that comes in several slices
    for i, j, done, data, bounds in text_slices(texts, breaks=TERMS["breaks"]):
        words = Words(data, bounds, **TERMS)
        at = np.minimum(np.searchsorted(model.words, words.hash), len(model.words) - 1)
        telling, offset = np.flatnonzero(model.words[at] == words.hash), words.offset
        score = model.scores[at[telling]]
        if j == i + 1:
            held.append((length + telling, score))
            length += len(words)
            if not done:
                continue
            telling, score = (np.concatenate(part) for part in zip(*held))
            offset, held, length = np.array([0, length]), [], 0
        total = np.cumsum(score) + model.background * (telling - np.arange(len(telling)))
        bounds = np.searchsorted(telling, offset)
        for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if a == b:
                yield _LEAST, []
                continue
            n = int(offset[text + 1] - offset[text])
            segments = maximal_segments((total[a:b] - score[a:b]).tolist(), total[a:b].tolist())
            most = max(s for _, _, s in segments)
            value = model.rate * most + math.log(sum(math.exp(model.rate * (s - most)) for _, _, s in segments)) - math.log(n)
            start = int(offset[text])
            yield min(max(value, _LEAST), _MOST), [
                {"first": int(telling[a + i]) - start, "last": int(telling[a + j]) - start, "score": s}
                for i, j, s in segments if model.chance * n * math.exp(-model.rate * s) < 0.05]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word occurs; a text counts a word once."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []  # of a long text that comes in several slices
            for i, j, done, data, bounds in text_slices(batch.column(0), breaks=TERMS["breaks"]):
                words = Words(data, bounds, **TERMS)
                word, text = words.hash, np.repeat(np.arange(j - i), np.diff(words.offset))
                if j == i + 1:
                    held.append(np.unique(word))
                    if not done:
                        continue
                    word, held = np.concatenate(held), []
                    text = np.zeros(len(word), dtype=np.int64)
                order = np.lexsort((text, word))
                word, text = word[order], text[order]
                new = np.ones(len(word), dtype=bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                toxic = batch.column(1).slice(i, j - i).to_numpy(zero_copy_only=False)[text[new]]
                word, index = np.unique(word[new], return_inverse=True)
                ones = np.bincount(index, weights=toxic, minlength=len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(ones), pa.array(np.bincount(index, minlength=len(word)) - ones)],
                    ["word", "toxic", "clean"])
    return (labelled.mapInArrow(counted, "word long, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _rate(share: np.ndarray, scores: np.ndarray, background: float) -> float:
    """The positive root of the mean of exp(rate * score) - 1 over clean text."""
    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(np.minimum(middle * scores, 600))).sum() + (1 - share.sum()) * math.exp(middle * background)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low or 1e-3


def _logistic(x: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> tuple[float, float]:
    """Intercept and slope for counts of ones and zeros at each x, by Newton's method with a
    slight pull to zero."""
    terms, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        gradient = terms.T @ (ones - (ones + zeros) * p) - 1e-3 * weights
        curve = (terms * ((ones + zeros) * p * (1 - p))[:, None]).T @ terms + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), max(float(weights[1]), 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000,
                 least_z: float = 4.5) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    Of the labels, the ``max_labelled`` with the least hashes of doc_id are used; their
    number bounds the words that toxic texts hold more often by at least ``least_z`` standard errors,
    which are sent to every task. Null ids and labels are left out. Without labels of
    both kinds the model finds nothing and scores every text alike.
    """
    sample = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    counts = _word_counts(labelled).persist()
    total = counts.agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("clean").cast("double").alias("clean")).first()
    if not total.toxic or not total.clean:
        counts.unpersist()
        return ToxicityModel(np.empty(0, dtype=np.uint64), np.empty(0), -1.0, 1.0, 1.0, 0.0 if total.toxic else -5.0, 0.0)
    # The prior weighs as much as all toxic text.
    both = F.col("toxic") + F.col("clean")
    prior = both * (total.toxic / (total.toxic + total.clean))
    ones, zeros = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(ones / (2 * total.toxic - ones)) - F.log(zeros / (total.clean + total.toxic - zeros))
    # Likelihood ratio against an equal share in both kinds of text; its root is like a z-score,
    # also for words with few texts.
    ratio = (F.col("toxic") * F.log(F.col("toxic") / prior) + F.when(F.col("clean") > 0, F.col("clean") * F.log(
        F.col("clean") / (both - prior))).otherwise(0.0))
    rows = (counts.where((F.col("toxic") > 1) & (F.col("toxic") > prior))
            .select("word", "toxic", "clean", odds.alias("odds"), F.sqrt(F.greatest(2 * ratio, F.lit(0.0))).alias("z"))
            .where(F.col("z") >= least_z).collect())
    counts.unpersist()
    rows.sort(key=lambda r: r.word % (1 << 64))
    words = np.array([r.word % (1 << 64) for r in rows], dtype=np.uint64)
    scores = np.array([r.odds for r in rows])
    toxic, clean = sum(r.toxic for r in rows) / total.toxic, sum(r.clean for r in rows) / total.clean
    background = min(math.log((1 - toxic) / (1 - clean)), -1e-3) if rows else -1.0
    share = np.array([(r.clean + 0.5) / total.clean for r in rows])
    model = ToxicityModel(words, scores, background, _rate(share, scores, background) if rows else 1.0, 1.0, 0.0, 0.0)
    # Evidence within bounds, to a tenth: a histogram of at most 801 rows a label.
    bins = (labelled.select("toxic", F.round(_scorer(model)("text")["evidence"], 1).alias("x"))
            .groupBy("x").agg(F.sum("toxic").alias("ones"), F.count("*").alias("n")).orderBy("x").collect())
    x, ones, n = (np.array([float(r[i]) for r in bins]) for i in range(3))
    # K such that chance gives clean texts the evidence that one in twenty of them exceeds.
    zeros = np.cumsum(n - ones)
    edge = x[np.searchsorted(zeros, 0.95 * zeros[-1])]
    chance = 0.05 * math.exp(max(edge, 0.0))
    return model._replace(chance=chance, intercept=(fit := _logistic(x, ones, n - ones))[0], slope=fit[1])


def _scorer(model: ToxicityModel):
    @F.arrow_udf("struct<evidence:double,passages:array<struct<first:int,last:int,score:double>>>")
    def scorer(texts: pa.Array) -> pa.Array:
        found = list(_evidence(texts, model))
        passages = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array([e for e, _ in found], pa.float64()), pa.array([p for _, p in found], passages)],
                                          ["evidence", "passages"])
    return scorer


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct for each text: score (0 to 1; the probability of a toxic label) and passages (first
    and last word and score of every significant toxic segment). A null text is as an empty one:
    no passages, and the score of texts without evidence."""
    found = _scorer(model)(text)
    logit = F.lit(model.intercept) + F.lit(model.slope) * found["evidence"]
    return F.struct((1 / (1 + F.exp(-logit))).alias("score"), found["passages"].alias("passages"))
