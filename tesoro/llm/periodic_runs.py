"""Finds stretches of words that repeat with a fixed period, and collapses them to their first period.

The branching-tandem test on an enhanced suffix array: two neighbours in the array whose
common prefix is ``p`` words split the suffixes around them that share ``p`` words into two
parts. If a suffix of one part and the one ``p`` words further or before lie in different parts,
the words between them stand twice in a row and a third copy breaks off, so a run of period ``p``
ends there. Only the smaller part is tested, against the places of suffixes in the array, which
needs no tree. Rotating such a square to the left as long as the words agree gives the whole run.

Each text is searched on its own, but the texts of a block share the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.llm.arrays import blocks, ramp
from tesoro.llm.vocabulary import WordNumbers

MEMBERS = 1 << 20  # suffixes tested at a time
FOUND = "id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def suffix_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and each one's rank by its first 1, 2, 4, ... codes; the last ranks tell all apart.

    The last code, and every other one that ends a text, must occur nowhere else.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable").astype(np.int32)
    fresh = np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]])
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    ranks, size = [rank], 1
    while len(slots := np.flatnonzero(~(fresh & np.append(fresh[1:], True)))):
        at = order[slots]
        key = rank[at].astype(np.int64) * n + rank[at + size]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at
        fresh[slots] = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(fresh[slots], slots, 0))
        ranks.append(rank)
        size *= 2
    return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many codes each suffix shares with the one before it in the order; 0 at both ends."""
    out = np.zeros(len(order) + 1, dtype=np.int32)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b, shared = order[near - 1], order[near], np.zeros(len(near), dtype=np.int32)
    for k in reversed(range(len(ranks) - 1)):
        shared += (ranks[k][a + shared] == ranks[k][b + shared]).astype(np.int32) << k
    out[near] = shared
    return out


def parts(common: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border, where the part to its left begins and the part to its right ends.

    The left part reaches back to a shorter common prefix, the right one to one that isn't longer.
    """
    left, right = np.arange(len(common)) - 1, np.arange(len(common)) + 1
    todo = borders
    while len(todo := todo[common[left[todo]] >= common[todo]]):
        left[todo] = left[left[todo]]
    todo = borders
    while len(todo := todo[common[right[todo]] > common[todo]]):
        right[todo] = right[right[todo]]
    return left[borders], right[borders]


def branching_squares(order: np.ndarray, places: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square that a further copy doesn't follow; ``places`` is the inverse of ``order``."""
    borders = np.flatnonzero(common > 0)
    left, right = parts(common, borders)
    small_left = borders - left <= right - borders
    low, high = np.where(small_left, left, borders), np.where(small_left, borders, right)
    other_low, other_high = np.where(small_left, borders, left), np.where(small_left, right, borders)
    share = np.cumsum(high - low) // MEMBERS
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(borders)]
    starts, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for a, b in zip(cuts, cuts[1:]):
        counts = (high - low)[a:b]
        border = np.repeat(np.arange(a, b), counts)
        own = order[low[border] + ramp(counts)].astype(np.int64)
        period = common[borders[border]].astype(np.int64)
        for other in (own + period, own - period):
            place = places[np.clip(other, 0, len(order) - 1)]
            hit = (other >= 0) & (other < len(order)) & (place >= other_low[border]) & (place < other_high[border])
            starts.append(np.minimum(own, other)[hit])
            periods.append(period[hit])
    return np.concatenate(starts), np.concatenate(periods)


def runs_in(codes: np.ndarray, least_length: int, least_copies: int) -> np.ndarray:
    """Start, length and smallest period of the maximal runs in ``codes``, which are as ``suffix_ranks`` needs them."""
    order, ranks = suffix_ranks(codes)
    start, period = branching_squares(order, ranks[-1], common_prefixes(order, ranks))
    end = start + 2 * period
    for k in reversed(range(len(ranks) - 1)):
        before = start - (1 << k)
        same = (before >= 0) & (ranks[k][np.maximum(before, 0)] == ranks[k][np.maximum(before, 0) + period])
        start = np.where(same, before, start)
    found = np.stack([start, end - start, period], axis=1)
    found = found[found[:, 1] >= np.maximum(least_length, least_copies * period)]
    found = found[np.lexsort(found.T[[2, 1, 0]])]
    # a multiple of the smallest period gives the same stretch again
    return found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[: len(found)]]


def without_copies(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words but for those that a run contains after its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs.tolist():
        kept[start + period: start + length] = False
    return list(compress(words, kept))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 6, least_copies: int = 4) -> DataFrame:
    """``id_col``, ``n_words``, ``runs`` and ``collapsed`` of every text.

    A run is a stretch of words in which words ``period`` apart are equal, ``period`` being the
    smallest such number, that no word before or after it continues; it has ``least_length`` words and
    ``least_copies`` periods at least. ``runs`` has ``start``, ``length`` and ``period`` in words, by
    start and then period. ``collapsed`` is the text with only the first period of each run, its words
    joined by one space. Null and empty texts have no words and no runs; repeated rows are searched each;
    other columns are dropped. A text is searched in one piece, at some 100 bytes of memory a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordNumbers(lambda words: None, lambda: None)
        for batch in blocks(batches, "text", 1 << 20):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            numbers = known.of(texts)
            sizes = np.array([len(x) for x in numbers])
            first = np.concatenate([[0], np.cumsum(sizes + 1)])
            # words are told apart by text, and a code of its own ends each
            width = max((int(x.max()) for x in numbers if len(x)), default=0) + 2
            codes = np.concatenate([np.append(x + 1, 0) + k * width for k, x in enumerate(numbers)])
            found = runs_in(codes, least_length, least_copies)
            text = np.searchsorted(first, found[:, 0], side="right") - 1
            found[:, 0] -= first[text]
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            collapsed = [b" ".join(without_copies(body.split(), found[a:b]) if b > a else body.split()) for body, a, b in zip(texts, cuts, cuts[1:])]
            runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in found.T], ["start", "length", "period"])
            columns = [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, FOUND.format(kind=kind)).withColumnRenamed("id", id_col)
