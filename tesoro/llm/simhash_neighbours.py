"""Near-duplicate texts by the bit distance of their SimHash fingerprints, searched with vantage-point trees.

A vantage point splits fingerprints into those within a radius of it and those
beyond. By the triangle inequality, a fingerprint whose neighbours may lie on
the other side is within the maximum distance of that border; only such ones
are looked up on both sides. The first levels of the tree deal the fingerprints
out to shards, each of which goes on splitting its own until few are left, and
compares those in full. So the pairs found are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tesoro.llm.arrays import U, runs_of_sums
from tesoro.llm.components import connected_components
from tesoro.session import checkpointed

SAMPLE = 4096
LEAF = 48
UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def sketch_of(shingle: int) -> Callable[[Column], Column]:
    """The 64-bit SimHash of a text column, as a signed number."""

    @F.arrow_udf(LongType())
    def sketch(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(np.concatenate([sketches(texts[k: k + 256], shingle) for k in range(0, len(texts), 256)] or [np.zeros(0, dtype=np.int64)]))

    return sketch


def sketches(texts: pa.Array, shingle: int) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    counts = []
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        words = text.translate(UPPER).split()
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)] if words else []
        before = len(hashes)
        hashes.extend([digest(gram, 42) for gram in grams])
        counts.append(len(hashes) - before)
    counts = np.array(counts)
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = runs_of_sums(bits, counts) * 2 > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0]


class Node:
    """A vantage point, its radius, and what lies within and beyond; or the number of a shard."""

    def __init__(self, points: np.ndarray, depth: int, first: int = 0) -> None:
        self.shard = first
        self.point = None
        if depth and len(points) > 1:
            point, radius = vantage(points)
            near = np.bitwise_count(points ^ point) <= radius
            if near.all() or not near.any():
                return
            self.point, self.radius = point, radius
            self.near = Node(points[near], depth - 1, first)
            self.far = Node(points[~near], depth - 1, first + (1 << depth - 1))

    def deal(self, which: np.ndarray, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Shards, each with the points that have a place in it or may have neighbours there."""
        if self.point is None:
            yield self.shard, which
            return
        distance = np.bitwise_count(points[which] ^ self.point).astype(np.int64)
        yield from self.near.deal(which[distance <= self.radius + reach], points, reach)
        yield from self.far.deal(which[distance > self.radius - reach], points, reach)


def vantage(points: np.ndarray) -> tuple[np.uint64, int]:
    """Of some candidates the point whose median distance has the fewest other points near it."""
    best = None
    some = points[:: max(1, len(points) // 512)]
    for point in points[:: max(1, len(points) // 6)][:6]:
        distance = np.sort(np.bitwise_count(some ^ point).astype(np.int64))
        for radius in {int(distance[len(distance) * k // 8]) for k in (3, 4, 5)}:
            near = np.searchsorted(distance, radius, side="right") / len(distance)
            border = np.searchsorted(distance, radius + 2, side="right") - np.searchsorted(distance, radius - 2, side="right")
            cost = border / len(distance) + abs(near - 0.5)
            if 0 < near < 1 and (best is None or cost < best[0]):
                best = cost, point, radius
    return best[1:] if best else (points[0], 0)


def close_pairs(homes: np.ndarray, guests: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a home and a guest within ``reach`` bits, in batches."""
    todo = [(homes, guests)]
    while todo:
        homes, guests = todo.pop()
        if not len(homes) or not len(guests):
            continue
        if len(homes) > LEAF:
            point, radius = vantage(homes)
            own, other = (np.bitwise_count(x ^ point).astype(np.int64) for x in (homes, guests))
            if 0 < (near := own <= radius).sum() < len(homes):
                todo += [(homes[near], guests[other <= radius + reach]), (homes[~near], guests[other > radius - reach])]
                continue
        for k in range(0, len(guests), 1 << 14):
            some = guests[k: k + (1 << 14)]
            i, j = np.nonzero(np.bitwise_count(homes[:, None] ^ some[None, :]) <= reach)
            yield homes[i], some[j]


def links(prints: DataFrame, reach: int) -> DataFrame:
    """``a, b``: links between distinct fingerprints that join all within ``reach`` bits, directly or through others.

    Each shard returns links from each fingerprint to the least one it reaches
    there, not all pairs of a dense group.
    """
    prints = checkpointed(prints.select("fingerprint").distinct())
    total = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()], dtype=np.int64).view(U)
    tree = Node(sample, max(0, min(10, int(np.ceil(np.log2(max(1, total) / 16384))))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column(0)).view(U)
            home = np.zeros(len(points), dtype=np.int32)
            for shard, which in tree.deal(np.arange(len(points)), points, 0):
                home[which] = shard
            for shard, which in tree.deal(np.arange(len(points)), points, reach):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(which), shard, dtype=np.int32)), pa.array(points[which].view(np.int64)),
                                                  pa.array(home[which] == shard)], ["shard", "fingerprint", "home"])

    def search(shard: pa.Table) -> pa.Table:
        points, home = np.unique(np.asarray(shard.column("fingerprint")).view(U)), np.asarray(shard.column("home"))
        homes = np.asarray(shard.column("fingerprint")).view(U)[home]
        root = np.arange(len(points))
        for a, b in close_pairs(homes, points, reach):
            join(root, np.searchsorted(points, a), np.searchsorted(points, b))
        moved = np.flatnonzero(root != np.arange(len(points)))
        return pa.table({"a": points[moved].view(np.int64), "b": points[root[moved]].view(np.int64)})

    dealt = prints.mapInArrow(deal, "shard int, fingerprint bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint")


def join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of each pair; ``root`` holds the least member of every element's group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, most_bits: int) -> DataFrame:
    """``id, row, fingerprint, root``: rows of the same group have the same root. ``row`` is a hash of id and text."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), sketch_of(shingle)(F.col(text_col)).alias("fingerprint"))
    prints = checkpointed(rows)
    return prints.join(connected_components(links(prints, most_bits)).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "id", "row", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the least id reachable over close fingerprints.

    A fingerprint is the SimHash of a text's word shingles (A-Z lower-cased,
    words without ASCII white space, repeats counted); fewer words than a
    shingle make one, and a text without words or a null has fingerprint 0,
    linked like any other. Texts link at ``most_bits`` different bits or fewer.
    Repeated rows stay and share a component; null ids never name one unless it has no other. Other columns are dropped.
    """
    rows = grouped(docs, id_col, text_col, shingle, most_bits)
    named = rows.join(rows.groupBy("root").agg(F.min("id").alias("component_id")), "root")
    return named.select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with its columns: that with the least id, a null id last.

    Groups are those of ``near_duplicate_groups``.
    """
    best = grouped(docs, id_col, text_col, shingle, most_bits).groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("x"))
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("row"))
    return whole.join(best.select("x.row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
