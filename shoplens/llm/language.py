"""Languages of a document, as a mixture.

Character trigrams of known documents give each language a likelihood. A text
may hold several languages, so expectation-maximisation estimates their shares
from its trigrams, and the set of languages is the one whose likelihood stands
up to a penalty for every language in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import slices, texts, with_results
from shoplens.llm.counting import summed_vectors

BUCKETS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 12
UNKNOWN = "und"
# Trigrams overlap and follow each other, so a text says less than its length in trigrams.
EVIDENCE = 1 / 3


def letter_table() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


_letters: list[np.ndarray] = []


def trigrams(documents: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigram buckets of each document: (document, bucket, count).

    Letters are lower-cased; whatever stands between two words counts as one blank.
    """
    if not _letters:
        _letters.append(letter_table())
    codes = [np.frombuffer(f" {x.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32) for x in documents]
    owner = np.repeat(np.arange(len(codes)), [len(x) for x in codes])
    code = _letters[0][np.concatenate(codes)] if codes else np.zeros(0, np.uint32)
    same = np.r_[False, owner[1:] == owner[:-1]]
    keep = (code > 0) | ~np.r_[False, code[:-1] == 0] | ~same
    code, owner = code[keep].astype(np.uint64), owner[keep]
    if len(code) < 3:
        return (np.zeros(0, np.int64),) * 3
    mixed = (code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + code[2:] * np.uint64(0x165667B19E3779F9))
    mixed ^= mixed >> np.uint64(29)
    bucket = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int64)
    inside = (owner[:-2] == owner[2:]) & (code[1:-1] > 0)
    keys, counts = np.unique(owner[:-2][inside] * BUCKETS + bucket[inside], return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


@dataclass
class LanguageModel:
    languages: list[str]
    #: Probability of each trigram bucket (row) in each language (column).
    likelihood: np.ndarray


def train(docs: DataFrame, known: Column, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the trigrams of every document for which `known` holds and `lang` is set."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), object)
            owner, bucket, n = trigrams(texts(batch.column("text")))
            for name in set(names):
                here = names[owner] == name
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                total += np.bincount(bucket[here], weights=n[here], minlength=BUCKETS).astype(np.int64)
        return totals

    labelled = docs.filter(known & F.col(lang).isNotNull()).select(F.col(text).alias("text"),
                                                                  F.col(lang).alias("lang"))
    totals = summed_vectors(labelled, BUCKETS, count)
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    counts = np.stack([totals[x] for x in languages], axis=1) + SMOOTHING
    return LanguageModel(languages, (counts / counts.sum(axis=0)).astype(np.float32))


def mixtures(owner: np.ndarray, likelihood: np.ndarray, counts: np.ndarray, allowed: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log-likelihood.

    `owner` ascends and names every document; `likelihood` and `counts` have a
    row for each distinct trigram of it.
    """
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    totals = np.add.reduceat(counts, first)[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = likelihood * shares[owner]
        parts *= (counts / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, first, axis=0) / totals
    fit = np.log((likelihood * shares[owner]).sum(axis=1)) * counts
    return shares, np.add.reduceat(fit, first)


def language_sets(model: LanguageModel, documents: list[str]) -> np.ndarray:
    """Shares of every language in each document; rows of zeros where there are no letters.

    Sets grow by the language with the next largest share and are kept while
    the penalised likelihood rises.
    """
    owner, bucket, counts = trigrams(documents)
    out = np.zeros((len(documents), len(model.languages)))
    if not len(owner) or not model.languages:
        return out
    found, owner = np.unique(owner, return_inverse=True)
    likelihood = model.likelihood[bucket].astype(np.float64)
    counts = counts.astype(np.float64)
    penalty = 0.5 * np.log(np.bincount(owner, weights=counts) + 1)
    full, _ = mixtures(owner, likelihood, counts, np.ones((len(found), len(model.languages))))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best = (rank == 0).astype(float)
    logs = np.log((likelihood * best[owner]).sum(axis=1)) * counts
    score = np.bincount(owner, weights=logs) * EVIDENCE
    rising = np.arange(len(found))
    for size in range(2, len(model.languages) + 1):
        # Only documents whose last addition paid off try one more language.
        here = np.isin(owner, rising)
        place = np.searchsorted(rising, owner[here])
        shares, fit = mixtures(place, likelihood[here], counts[here], (rank[rising] < size).astype(float))
        new = fit * EVIDENCE - (size - 1) * penalty[rising]
        better = new > score[rising]
        rising, shares = rising[better], shares[better]
        if not len(rising):
            break
        score[rising], best[rising] = new[better], shares
    out[found] = best
    return out


MIXTURE = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType()))])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add the main language of each whole text, its share and the shares of all its languages.

    `lang_pred` is `und`, with score 0, for a null text, a text without letters
    and a model without languages. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        known = shared.value
        for batch in slices(batches, "__text"):
            shares = language_sets(known, texts(batch.column("__text")))
            top = shares.argmax(axis=1) if known.languages else np.zeros(len(shares), int)
            score = shares.max(axis=1, initial=0.0)
            names = [known.languages[i] if s > 0 else UNKNOWN for i, s in zip(top, score, strict=True)]
            maps = [[(known.languages[k], float(row[k])) for k in np.flatnonzero(row)] for row in shares]
            yield batch, [pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0)),
                          pa.array(maps, pa.map_(pa.string(), pa.float64()))]

    return with_results(docs, text, MIXTURE, work)
