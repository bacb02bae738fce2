"""Grades texts with an ordinal cumulative-link model on hashed words.

One weight for each hashed feature gives a text a score; ordered thresholds turn it
into the chance of each grade or better. Features are the distinct words and the
shares of capitals, symbols and repetition. The model is fitted on the driver to
a bounded sample of rated texts, whose features Spark tasks compute.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tesoro.llm.arrays import blocks, list_column, runs_of_sums
from tesoro.llm.vocabulary import WordNumbers

BITS = 24
EDGES = re.compile(r"^\W+|\W+$")
SHARES = np.array([0.01, 0.05, 0.2, 0.5])


def hashed(feature: str) -> int:
    return zlib.crc32(feature.encode()) >> 32 - BITS


class Features:
    """Hashed features of texts."""

    def __init__(self) -> None:
        self.words = WordNumbers(self.learn, self.forget)
        self.forget()
        self.shares = [np.array([hashed(f"share of {kind} over {share}") for share in (0, *SHARES)]) for kind in ("capitals", "symbols", "repeats")]

    def forget(self) -> None:
        self.feature, self.kinds = np.zeros(0, dtype=np.int64), np.zeros((0, 2), dtype=bool)

    def learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        bare = [EDGES.sub("", text) for text in texts]
        self.feature = np.concatenate([self.feature, np.array([hashed(text.lower()) for text in bare], dtype=np.int64)])
        kinds = [(len(text) > 1 and text.isupper(), len(word) - len(text) > 1 or not text) for word, text in zip(texts, bare)]
        self.kinds = np.concatenate([self.kinds, np.array(kinds, dtype=bool).reshape(-1, 2)])

    def of(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The distinct features of each text."""
        for codes in self.words.of(texts):
            if not len(codes):
                yield codes
                continue
            shares = [*self.kinds[codes].mean(axis=0), (codes[1:] == codes[:-1]).mean() if len(codes) > 1 else 0.0]
            yield np.unique(np.concatenate([self.feature[codes], [own[np.searchsorted(SHARES, share)] for own, share in zip(self.shares, shares)]]))


def fit(rows: list[np.ndarray], grades: np.ndarray, best: int, least_texts: int = 5, steps: int = 250, decay: float = 2e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with their weights, and the thresholds between grades 0 to ``best``, by gradient descent on the log-likelihood.

    Features of fewer than ``least_texts`` texts have no weight.
    """
    if not len(rows):
        return np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(best)
    counts = np.array([len(row) for row in rows])
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *rows])
    names, which, seen = np.unique(flat, return_inverse=True, return_counts=True)
    common = seen >= least_texts
    place = np.cumsum(common) - 1
    counts = runs_of_sums(common[which].astype(np.int64), counts)
    which = place[which[common[which]]]
    names = names[common]
    of = np.repeat(np.arange(len(rows)), counts)
    share = np.array([(grades > k).mean() for k in range(best)]).clip(0.01, 0.99)
    start = -np.log(share / (1 - share))
    # the first threshold, then the logarithms of the steps between them, which keeps them in order
    values = np.concatenate([np.zeros(len(names)), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        weights, free = values[: len(names)], values[len(names):]
        limits = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        score = np.bincount(of, weights[which], len(rows))
        chance = 1 / (1 + np.exp(np.clip(limits - score[:, None], -30, 30)))  # of a grade above each threshold
        # chance of the grade given, as a difference of two neighbours, and its slope in each
        upper = np.concatenate([np.ones((len(rows), 1)), chance], axis=1)[np.arange(len(rows)), grades]
        lower = np.concatenate([chance, np.zeros((len(rows), 1))], axis=1)[np.arange(len(rows)), grades]
        own = np.maximum(upper - lower, 1e-9)
        slope = (lower * (1 - lower) - upper * (1 - upper)) / own / len(rows)
        to_limits = np.zeros((len(rows), best + 2))
        np.add.at(to_limits, (np.arange(len(rows)), grades), upper * (1 - upper) / own)
        np.add.at(to_limits, (np.arange(len(rows)), grades + 1), -lower * (1 - lower) / own)
        limit_slope = to_limits[:, 1: best + 1].mean(axis=0)
        free_slope = np.cumsum(limit_slope[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        gradient = np.concatenate([np.bincount(which, slope[of], len(names)) + decay * weights / 10, free_slope])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    free = values[len(names):]
    return names, values[: len(names)], np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def trained(docs: DataFrame, ratings: DataFrame, id_col: str, text_col: str, grade_col: str, best: int, most_ratings: int) -> Callable[[Column], Column]:
    """The chances of grade 1, 2, ... or better as a function of a text column."""
    chosen = (ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).filter(F.col("grade").between(0, best)).dropna()
              .orderBy(F.xxhash64("id"), "id", "grade").limit(most_ratings))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Features()
        for batch in blocks(batches, "text", 1 << 20):
            found = [x.astype("<i4").tobytes() for x in known.of(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], ["grade", "features"])

    rated = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("grade", "text")
    sample = sorted((r.features, r.grade) for r in rated.mapInArrow(features, "grade int, features binary").collect())
    names, weights, limits = fit([np.frombuffer(x, dtype="<i4").astype(np.int64) for x, _ in sample], np.array([g for _, g in sample], dtype=np.int64), best)

    @F.arrow_udf(ArrayType(DoubleType()))
    def chances(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, weight = Features(), np.zeros(1 << BITS, dtype=np.float32)
        weight[names] = weights
        for texts in parts:
            score = [float(weight[own].sum()) if len(own) else 0.0 for k in range(0, len(texts), 256)
                     for own in known.of(texts[k: k + 256].cast(pa.binary()).fill_null(b"").to_pylist())]
            chance = 1 / (1 + np.exp(np.clip(limits - np.array(score).reshape(-1, 1), -30, 30)))
            yield list_column(chance.ravel(), np.full(len(texts), len(limits)))

    return chances


def graded(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
           best: int = 2, most_ratings: int = 10_000) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``at_least``, the chances of grade 1, 2, ... or better, up to ``best``.

    ``ratings`` has ``id_col`` and ``grade_col`` (0 to ``best``; others and nulls are left out). Up to
    ``most_ratings`` of them, picked by a hash of their ids, train the model. Null and
    empty texts have no features and get the chances of the thresholds alone;
    repeated rows get equal grades; without ratings every chance is one half.
    Columns of ``docs`` with the new names are replaced.
    """
    chances = trained(docs, ratings, id_col, text_col, grade_col, best, most_ratings)
    out = docs.withColumn("at_least", chances(F.col(text_col)))
    return out.withColumn("expected_grade", F.aggregate("at_least", F.lit(0.0), lambda total, chance: total + chance))


def good_texts(docs: DataFrame, ratings: DataFrame, good: int, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
               least_chance: float = 0.5, most_ratings: int = 10_000) -> DataFrame:
    """The rows of ``docs`` whose chance of grade ``good``, the best one, is ``least_chance`` or more; all without ratings."""
    chances = trained(docs, ratings, id_col, text_col, grade_col, good, most_ratings)
    return docs.filter(F.get(chances(F.col(text_col)), F.lit(good - 1)) >= least_chance)
