"""Fingerprints that show how much two texts share: context-triggered piecewise hashing.

A rolling hash over a few bytes sets the borders of chunks, so an edit moves
only the borders near it. Every chunk adds one character to a signature. The mean
chunk size is a power of two times ``LEAST``, chosen by the text's length;
a fingerprint ``size:signature:signature`` has the signatures at that size and
at twice that, so that texts of half the length can still be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tesoro.llm.arrays import U, gram_hashes, span_hashes
from tesoro.llm.routing import bucket_count

LEAST = 3  # bytes of a chunk at the least size
LENGTH = 64  # characters of a signature, about
WINDOW = 7  # bytes of the rolling hash
COMMON = 4  # characters in a row that two signatures must share to count as alike
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprint(text: bytes) -> str:
    """The fingerprint of a whole text; equal texts have equal ones."""
    data = np.frombuffer(text, dtype=np.uint8)
    size = LEAST
    while size * LENGTH < len(data):
        size *= 2
    rolling = gram_hashes(data, WINDOW)
    signatures = []
    for chunk in (size, 2 * size):
        ends = np.flatnonzero(rolling % U(chunk) == chunk - 1) + WINDOW
        ends = np.unique(np.append(ends, len(data))) if len(data) else ends
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        signatures.append(DIGITS[(span_hashes(data, starts, ends) >> U(58)).astype(np.int64)].tobytes().decode())
    return f"{size}:{signatures[0]}:{signatures[1]}"


def likeness(a: str, b: str) -> float:
    """1 less the edit distance (characters inserted or removed, over all characters) of signatures at a common chunk size.

    0 without a common size, or without ``COMMON`` equal characters in a row.
    """
    if a == b:
        return 1.0
    (size_a, *own), (size_b, *other) = a.split(":"), b.split(":")
    sizes_a, sizes_b = (dict(zip((int(size), 2 * int(size)), parts)) for size, parts in ((size_a, own), (size_b, other)))
    return max((alike(sizes_a[size], sizes_b[size]) for size in sizes_a.keys() & sizes_b.keys()), default=0.0)


def alike(a: str, b: str) -> float:
    if len(a) < COMMON or len(b) < COMMON:
        return float(a == b and bool(a))
    runs = {a[i: i + COMMON] for i in range(len(a) - COMMON + 1)}
    if not any(b[i: i + COMMON] in runs for i in range(len(b) - COMMON + 1)):
        return 0.0
    # longest common subsequence, one bit for each character of a
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    common = len(a) - row.bit_count()
    return 2 * common / (len(a) + len(b))


@F.pandas_udf(StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; null is empty."""
    return texts.fillna("").map(lambda text: fingerprint(text.encode()))


def next_to_each_other(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``part, follows, id, text``, sorted so that in each part every text has the one with the next smaller id behind it.

    Parts are ranges of ids. The first text of a range is also the last of the one
    before, as ``follows``; the greatest id follows the least. Only ids are
    counted beforehand, and texts move once.
    """
    parts = bucket_count(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    borders = np.unique(np.array(rows.select(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or [], dtype=np.int64))
    known = F.coalesce("id", F.lit(-(2**63)))  # pandas would turn numbers with nulls into floats

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(borders) - np.searchsorted(borders, ids.to_numpy()), dtype="int32")

    first = sorted(tuple(r) for r in rows.select(known.alias("id")).groupBy(part_of("id").alias("part")).agg(F.max("id")).collect())
    before = {head: first[k - 1][0] for k, (_, head) in enumerate(first)}

    @F.pandas_udf("array<int>")
    def parts_of(ids: pd.Series) -> pd.Series:
        own = (len(borders) - np.searchsorted(borders, ids.to_numpy())).tolist()
        return pd.Series([[part, before[i]] if i in before else [part] for part, i in zip(own, ids.tolist())])

    placed = rows.select("id", "text", F.posexplode(parts_of(known)).alias("follows", "part"))
    return placed.repartition(parts, "part").sortWithinPartitions("part", "follows", F.col("id").desc_nulls_last(), F.xxhash64("text"))


def half_overwritten(text: str, by: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``by``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + by[:half]


def compare_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How alike each text's fingerprint is to that of the next text, and of itself with its last half overwritten by it.

    The next text is that with the next smaller id; the greatest follows the
    least. Returns ``id_col``, ``n_chars``, ``edited_sha256`` (of the overwritten text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (0 to 1). Null texts are empty; null ids come after all others, and rows with
    equal ids in the order of a hash of their texts; other columns are dropped.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        last = None  # part, id, text and fingerprint that wait for the next
        for batch in batches:
            found = []
            for part, follows, name, text in zip(*(batch.column(x) for x in ("part", "follows", "id", "text"))):
                part, text = part.as_py(), text.as_py() or ""
                own = fingerprint(text.encode()) if not follows.as_py() or last else ""
                if last and last[0] == part:
                    edited = half_overwritten(last[2], text).encode()
                    changed = fingerprint(edited)
                    found.append((last[1], len(last[2]), hashlib.sha256(edited).hexdigest(), last[3], changed, likeness(last[3], changed), likeness(last[3], own)))
                last = None if follows.as_py() else (part, name.as_py(), text, own)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names)

    schema = "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return next_to_each_other(docs, id_col, text_col).select("part", "follows", "id", "text").mapInArrow(compared, schema).withColumnRenamed("id", id_col)
