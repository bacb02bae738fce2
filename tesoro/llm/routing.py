"""Finding keys that occur more than once, over all rows, without bringing a frequent key into one task.

Tasks send occurrences of 64-bit keys (hashes of pieces of text) to buckets of
the key range. Before that they settle what they can among their own rows: of
a key with many occurrences in a block only two leave for the key's bucket, and
the others, known to be repeated, travel in buckets of their own. So what one
bucket gets of a single key is bounded by the number of blocks, not of rows.

The number of buckets is ``spark.sql.shuffle.partitions``; a bucket is held in
memory by one task, so that setting has to grow with the data, as for any
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.arrays import U, binary_column, list_column, raw_values

#: ``keys`` and ``lows`` hold a number for each occurrence, the others one for each run of occurrences in a row of the corpus.
SENT = "bucket int, keys binary, lows binary, rows binary, ranks binary, highs binary, sizes binary"
#: When an occurrence of a key counts as repeated: a smaller rank has the key, another rank has it, or it simply occurs again.
LATER, OTHER, AGAIN = "later", "other", "again"
#: As AGAIN, but the answers are final.
SURE = "sure"
FOUND = "home int, rows binary, places binary"


def bucket_count(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def runs(keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values in sorted ``keys``."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)


def extremes(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, the least and the greatest rank among each key's occurrences, one for each occurrence."""
    first = runs(keys)
    sizes = np.diff(np.append(first, len(keys)))
    if not len(first):
        return ranks, ranks
    return np.repeat(np.minimum.reduceat(ranks, first), sizes), np.repeat(np.maximum.reduceat(ranks, first), sizes)


def send(keys: np.ndarray, rows: np.ndarray, ranks: np.ndarray, places: np.ndarray, buckets: int, mode: str) -> pa.RecordBatch:
    """Occurrences of one block, in the order of their rows and places, as one row for each bucket.

    Ranks are one for each row of the corpus. But for ``LATER`` and ``SURE``, whose answers are
    final, only 32 bits of the keys are sent: a bucket is small enough for few keys
    to be mistaken for another.
    """
    own = np.arange(len(keys)) if mode in (AGAIN, SURE) else ranks
    order = np.argsort(keys)
    least, most = extremes(keys[order], own[order])
    known = np.empty(len(keys), dtype=bool)
    known[order] = own[order] > least if mode == LATER else (own[order] > least) & (own[order] < most)
    bucket = ((keys >> U(32)) * U(buckets) >> U(32)).astype(np.int64)
    bucket[known] = -1 - rows[known] % buckets
    keys = np.where(known, U(0), keys)
    order = np.argsort(bucket, kind="stable")
    bucket, keys, rows, ranks, places = (x[order] for x in (bucket, keys, rows, ranks, places))
    high = places >> 16
    fresh = np.ones(len(bucket), dtype=bool)
    fresh[1:] = (bucket[1:] != bucket[:-1]) | (rows[1:] != rows[:-1]) | (high[1:] != high[:-1])
    run = np.flatnonzero(fresh)
    sizes = np.diff(np.append(run, len(bucket)))
    first = runs(bucket)
    each, parts = np.diff(np.append(first, len(bucket))), np.diff(np.append(np.searchsorted(run, first), len(run)))
    keys = keys if mode in (LATER, SURE) else keys.astype(np.uint32)
    columns = [binary_column(keys, each), binary_column(places.astype(np.uint16), each)]
    columns += [binary_column(x, parts) for x in (rows[run], ranks[run], high[run].astype(np.int32), sizes.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), *columns], ["bucket", "keys", "lows", "rows", "ranks", "highs", "sizes"])


def settle(table: pa.Table, mode: str, homes: int) -> pa.Table:
    """The repeated occurrences of one bucket: the places that have them, by home."""
    sizes = raw_values(table.column("sizes"), np.int32)
    rows, ranks = (np.repeat(raw_values(table.column(x), np.int64), sizes) for x in ("rows", "ranks"))
    places = np.repeat(raw_values(table.column("highs"), np.int32), sizes) << 16 | raw_values(table.column("lows"), np.uint16).astype(np.int32)
    if table.column("bucket")[0].as_py() >= 0:
        keys = raw_values(table.column("keys"), U if mode in (LATER, SURE) else np.uint32)
        ranks = np.arange(len(keys)) if mode in (AGAIN, SURE) else ranks
        order = np.argsort(keys)
        keys, rows, ranks, places = keys[order], rows[order], ranks[order], places[order]
        least, most = extremes(keys, ranks)
        again = ranks > least if mode == LATER else least < most
        rows, places = rows[again], places[again]
    return to_homes(rows, {"places": places}, homes)


def to_homes(rows: np.ndarray, values: dict[str, np.ndarray], homes: int) -> pa.Table:
    """Values found for rows of the corpus, as one row for each home, a share of all rows by their keys."""
    home = rows % homes
    order = np.argsort(home, kind="stable")
    first = runs(home[order])
    sizes = np.diff(np.append(first, len(rows)))
    columns = {"home": home[order][first].astype(np.int32), "rows": binary_column(rows[order], sizes)}
    return pa.table(columns | {name: binary_column(x[order], sizes) for name, x in values.items()})


def gathered(found: DataFrame, kinds: dict[str, type]) -> DataFrame:
    """``row`` and, for each name, the array of all values that ``to_homes`` sent for the row."""

    def gather(table: pa.Table) -> pa.Table:
        rows = raw_values(table.column("rows"), np.int64)
        order = np.argsort(rows, kind="stable")
        first = runs(rows[order])
        sizes = np.diff(np.append(first, len(rows)))
        return pa.table({"row": rows[order][first]} | {name: list_column(raw_values(table.column(name), kind)[order], sizes) for name, kind in kinds.items()})

    names = {np.int32: "int", np.int64: "bigint"}
    return found.groupBy("home").applyInArrow(gather, ", ".join(["row bigint", *(f"{name} array<{names[kind]}>" for name, kind in kinds.items())]))


def settled(sent: DataFrame, mode: str) -> DataFrame:
    """``row, places``: every place of a row whose key is repeated."""
    homes = bucket_count(sent.sparkSession)
    return gathered(sent.groupBy("bucket").applyInArrow(lambda table: settle(table, mode, homes), FOUND), {"places": np.int32})
