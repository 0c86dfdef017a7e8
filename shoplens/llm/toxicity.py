"""Toxic passages and a toxicity score for every document.

Words get log-odds between toxic and clean documents, with a Dirichlet prior
from the word's frequency in the whole corpus. A passage is a stretch of words
whose log-odds add up; one linear scan finds all maximal ones. How high
passages score by chance follows an extreme-value law, so a document's score
weighs its passages against its length and is then set to a probability.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import slices, texts, with_results
from shoplens.llm.counting import summed_vectors

BUCKETS = 1 << 18
# Labelled documents that the word scores are learned from, at most. Their ids
# and labels are sent to every executor.
LABELLED_ROWS = 50_000
# Weight of the corpus-wide frequencies, in words.
PRIOR_WORDS = 20_000.0
# Standard errors by which a word's log-odds must differ from zero.
ERRORS = 2.0
# Taken off every word's log-odds, so that chance passages end.
DRIFT = 0.1
# Passages that a clean document of the same length has less often than this are reported.
EXPECTED_BY_CHANCE = 0.05
REMEMBERED_PIECES = 100_000
BIN = 0.25
EDGE = ".,;:!?\"'()[]{}<>-_*`…«»“”‘’¿¡\\/|"

_known: dict[str, int] = {}


def word_buckets(documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word, punctuation around it aside, and the words per document."""
    if len(_known) > REMEMBERED_PIECES:
        _known.clear()
    pieces: list[str] = []
    counts = []
    for text in documents:
        words = text.lower().split()
        pieces += words
        counts.append(len(words))
    for piece in set(pieces).difference(_known):
        _known[piece] = zlib.crc32(piece.strip(EDGE).encode("utf-8", "surrogatepass")) % BUCKETS
    return np.fromiter(map(_known.__getitem__, pieces), np.int64, len(pieces)), np.array(counts, np.int64)


def word_scores(corpus: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket between toxic and clean text, shrunk towards the corpus.

    What lies within the error of the log-odds counts as no difference.
    """
    prior = PRIOR_WORDS * (corpus + 0.01) / (corpus + 0.01).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    error = np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - ERRORS * error, 0) - DRIFT


def decay_rate(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The positive x at which exp(x * score) has mean 1 over clean words."""
    if not frequency.sum() or scores[frequency > 0].max(initial=-1.0) <= 0:
        return 1.0
    share = frequency / frequency.sum()
    low, high = 1e-3, 1.0
    while (share * np.exp(np.minimum(high * scores, 700))).sum() < 1 and high < 64:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        if (share * np.exp(np.minimum(middle * scores, 700))).sum() < 1:
            low = middle
        else:
            high = middle
    return low


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages (start, end, score) in one pass (Ruzzo and Tompa)."""
    positive = scores > 0
    if not positive.any():
        return []
    first = np.flatnonzero(np.r_[True, positive[1:] != positive[:-1]])
    total = np.cumsum(np.add.reduceat(scores, first))
    ends = np.r_[first[1:], len(scores)]
    at = np.flatnonzero(positive[first])
    before = np.where(at > 0, total[at - 1], 0.0)
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, link
    for low, high, start, end in zip(before.tolist(), total[at].tolist(), first[at].tolist(),
                                     ends[at].tolist(), strict=True):
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, start, end, j))
                break
            low, start = found[j][0], found[j][2]
            link = found[j][4]
            del found[j:]
            j = link
    return [(start, end, high - low) for low, high, start, end, _ in found]


@dataclass
class ToxicityModel:
    scores: np.ndarray
    #: Decay of passage scores by chance, and the logarithm of their rate per word.
    decay: float
    log_rate: float
    slope: float = 1.0
    intercept: float = 0.0


def evidence(model: ToxicityModel, words: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
    """How unlikely the best passages together are by chance, and the significant ones.

    The evidence is the largest, over r, negative log-probability of r passages
    with such scores in a clean text of that length.
    """
    if not len(words):
        return 0.0, []
    found = passages(model.scores[words])
    if not found:
        return 0.0, []
    length = np.log(len(words)) + model.log_rate
    scores = np.array([x[2] for x in found]) * model.decay - length
    ordered = np.sort(scores)[::-1]
    ordered = ordered[: max(1, int((ordered > 0).sum()))]
    r = np.arange(1, len(ordered) + 1)
    # log(r! (r - 1)!) by Stirling's series is exact enough here.
    log_factorial = np.cumsum(np.log(r))
    together = np.cumsum(ordered)
    log_p = (-together + (r - 1) * np.log(np.maximum(together, 1.0))
             - log_factorial - (log_factorial - np.log(r)))
    significant = [x for x, s in zip(found, scores, strict=True) if s > -np.log(EXPECTED_BY_CHANCE)]
    return float(max(0.0, -log_p.min())), significant


RESULT = T.StructType([
    T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_evidence", T.DoubleType()),
    T.StructField("toxic_passages", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType()),
        T.StructField("score", T.DoubleType())])))])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1), the evidence behind it and the toxic passages by word number.

    Null and empty texts have no evidence and the lowest score. Other columns pass
    through; those with the names of results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        known = shared.value
        for batch in slices(batches, "__text"):
            words, counts = word_buckets(texts(batch.column("__text")))
            found = [evidence(known, x) for x in np.split(words, np.cumsum(counts)[:-1])]
            x = np.array([e for e, _ in found])
            chance = 1 / (1 + np.exp(-(known.intercept + known.slope * np.sqrt(x))))
            spans = [[{"first_word": a, "last_word": b - 1, "score": s} for a, b, s in p] for _, p in found]
            yield batch, [pa.array(chance), pa.array(x),
                          pa.array(spans, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()),
                                                              ("score", pa.float64())])))]

    return with_results(docs, text, RESULT, work)


def _logistic(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability of `toxic` at x, from counts, by Newton's method."""
    weight = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], axis=1)
    n = toxic + clean
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        slope = design.T @ (toxic - n * p) - 1e-3 * weight
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weight = weight + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(weight[0], 0.0)), float(weight[1])


def train(docs: DataFrame, labels: DataFrame, known: Column, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn word scores and their calibration from labelled documents.

    `labels` has doc_id and toxic (0 or 1; others are ignored); `known` says of a
    doc_id whether its label may be used. At most `rows` labels are used, those
    with the smallest hash. Three quarters of them teach the words and the rest
    the calibration. The prior counts the words of all documents. Without
    labels of both kinds every document gets the same score.
    """
    usable = (labels.filter(known & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(rows)
              .withColumn("part", F.when(F.pmod("order", F.lit(4)) == 0, 2).otherwise(0) + F.col("toxic"))
              .select("doc_id", F.col("part").cast("int").alias("part")))
    usable = F.broadcast(usable)

    def count(batches):
        totals = {name: np.zeros(BUCKETS, np.int64) for name in ("corpus", "clean", "toxic")}
        for batch in slices(batches, "text"):
            words, counts = word_buckets(texts(batch.column("text")))
            part = np.repeat(np.asarray(batch.column("part").fill_null(-1)), counts)
            totals["corpus"] += np.bincount(words, minlength=BUCKETS)
            for name, value in (("clean", 0), ("toxic", 1)):
                totals[name] += np.bincount(words[part == value], minlength=BUCKETS)
        return totals

    marked = docs.select("doc_id", "text").join(usable, "doc_id", "left").select("text", "part")
    none = np.zeros(BUCKETS, np.int64)
    totals = summed_vectors(marked, BUCKETS, count)
    corpus, clean, toxic = (totals.get(x, none) for x in ("corpus", "clean", "toxic"))
    if not clean.any() or not toxic.any():
        return ToxicityModel(np.full(BUCKETS, -1.0), 1.0, 0.0, 0.0, -3.0)
    scores = word_scores(corpus, toxic, clean)
    model = ToxicityModel(scores, decay_rate(scores, clean), np.log(0.1))
    held = docs.select("doc_id", "text").join(usable.filter("part >= 2"), "doc_id")
    bins = (score(held, model).groupBy(F.floor(F.sqrt("toxic_evidence") / BIN).alias("bin"), "part")
            .count().collect())
    places = sorted({r["bin"] for r in bins})
    if places:
        by = {(r["bin"], r["part"]): r["count"] for r in bins}
        model.slope, model.intercept = _logistic(
            (np.array(places, float) + 0.5) * BIN, np.array([by.get((b, 3), 0) for b in places], float),
            np.array([by.get((b, 2), 0) for b in places], float))
    return model
