"""Removes passages of words that an earlier document has.

Difference-cover anchors: of every ``PERIOD`` word positions only those in
``COVER`` are looked at, and a hash of the next words is taken there. ``COVER``
is a difference cover: for any two positions some common shift moves both onto
it. So two equal passages of ``window`` words, wherever they start, share an
anchor at the same distance from their starts. Anchors that several documents
hold are then extended: each window around them is compared as a whole, and the
words it covers are removed where a smaller document id has the same window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.llm.arrays import BASE, U, blocks, chunks, flat, mixed, powers, ramp, span_hashes, word_spans
from tesoro.llm.routing import LATER, OTHER, SENT, bucket_count, send, settled

PERIOD = 7
COVER = np.array([0, 1, 3])  # every difference modulo 7 is that of two of these


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word's number."""
    data, offsets = flat(batch.column("text"))
    hashes, counts = [np.zeros(0, dtype=U)], [np.zeros(1, dtype=np.int64)]
    for a, b in chunks(offsets):
        part = data[offsets[a]: offsets[b]]
        starts, ends, first = word_spans(part, offsets[a: b + 1] - offsets[a])
        hashes.append(span_hashes(part, starts, ends))
        counts.append(np.diff(first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _phrases(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    sums = np.zeros(len(words) + 1, dtype=U)
    up, down = powers(len(words) + 1)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mixed((sums[starts + size] - sums[starts]) * down[starts] + U(size * BASE % 2**64))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id has.

    Words are runs without ASCII white space. A passage is ``window`` words
    (9 at least) in a row; a word goes if any passage over it also starts in a
    document with a smaller id, judged on the texts as they came. Returns
    ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by one space; other columns are dropped. A null text has no words. Equal ids are one
    document as to order, so repeated rows don't remove each other's words; a
    null id is neither smaller nor greater than any.
    """
    if window < PERIOD + 2:
        raise ValueError(f"window must be {PERIOD + 2} words at least")
    anchor = window - PERIOD + 1
    buckets = bucket_count(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            batch = batch.filter(batch.column("id").is_valid())
            words, first = _words(batch)
            counts = np.diff(first)
            place = ramp(counts)
            of = np.repeat(np.arange(len(counts)), counts)
            at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (place + anchor <= counts[of]) & (counts[of] >= window))
            row = np.asarray(batch.column("row"))[of[at]]
            yield send(_phrases(words, at, anchor), row, row, place[at], buckets, OTHER)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words, first = _words(batch)
            counts = np.diff(first)
            marks = batch.column("places")
            of = np.repeat(np.arange(len(counts)), np.asarray(marks.value_lengths()))
            at = first[of] + np.asarray(marks.flatten())
            near = np.zeros(len(words) + 1, dtype=np.int32)  # windows that hold an anchor start at most PERIOD - 1 words before it
            np.add.at(near, np.maximum(at - (PERIOD - 1), first[of]), 1)
            np.add.at(near, at + 1, -1)
            place = ramp(counts)
            of = np.repeat(np.arange(len(counts)), counts)
            at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (place + window <= counts[of]))
            row, doc = (np.asarray(batch.column(x)) for x in ("row", "id"))
            yield send(_phrases(words, at, window), row[of[at]], doc[of[at]], place[at], buckets, LATER)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            total, removed, kept = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                total.append(len(words))
                if places.is_valid:
                    covered = np.zeros(len(words) + 1, dtype=np.int64)
                    at = np.asarray(places.values)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
                    words = list(compress(words, (np.cumsum(covered[:-1]) == 0).tolist()))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    shared = settled(rows.mapInArrow(anchors, SENT), OTHER)
    repeated = settled(rows.join(shared, "row").mapInArrow(windows, SENT), LATER)
    out = rows.join(repeated, "row", "left").mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept string")
    return out.withColumnRenamed("id", id_col)
