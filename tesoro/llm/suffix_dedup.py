"""Finds and removes strings that occur more than once, with suffix arrays and their common-prefix interval trees.

A corpus is too large for one suffix array, so its texts are first cut into
pieces that keep equal strings together. Each window of ``length`` bytes picks
the least hash among its runs of ``GRAM`` bytes; equal windows pick the same
run at the same distance. Runs that are picked in several places are anchors,
and the windows that picked one make up a piece. All pieces of an anchor meet in
one task, where a suffix array of the distinct pieces is sorted and scanned with
a stack. Every interval of suffixes with a common prefix of ``length`` bytes or
more, whose members differ in the byte before (so that it isn't part of a longer
repeat further left), is a repeat, and its members are all its occurrences.

A passage that very many texts have in different surroundings gives its anchors more
pieces than a task can search. Where only the repeated bytes are asked for, the windows of such
an anchor are sent to buckets by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tesoro.llm.arrays import U, blocks, chunks, flat, gram_hashes, list_column, mixed, ramp, span_hashes
from tesoro.llm.routing import AGAIN, FOUND, SENT, SURE, bucket_count, gathered, runs, send, settle, settled, to_homes

GRAM = 64
PORTION = 1 << 17  # bytes of pieces searched at a time; each takes some 200 bytes of memory meanwhile
CROWD = 5000  # places of an anchor from which its windows are spread
SHARES = 4  # groups of windows that each task adds up, one at a time
PIECES = "bucket int, text binary, keys array<int>, sizes array<int>, rows array<bigint>, starts array<int>, groups array<bigint>"
SPANS = "home int, rows binary, starts binary, ends binary, groups binary"


def picks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of bytes that windows pick: text, position, hash, and the first and last window that picked it.

    Of equal least hashes in a window the first is picked.
    """
    none = np.zeros(0, dtype=np.int64)
    full = gram_hashes(data, GRAM)
    hashes = (full >> U(32)).astype(np.uint32)  # enough to pick by
    width = length - GRAM + 1
    if len(hashes) < width:
        return none, none, full[:0], none, none
    least, size = hashes, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    # windows that lie in one text
    valid = np.zeros(len(data) + 1, dtype=np.int8)
    long = np.diff(offsets) >= length
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - length + 1, -1)
    valid = np.cumsum(valid[: len(least)], dtype=np.int8).astype(bool)
    # the pick can change where the least hash does, or one position after a hash equal to it
    fresh = np.ones(len(least), dtype=bool)
    fresh[1:] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1]) | ~valid[:-1]
    begin = np.flatnonzero(fresh & valid)
    borders = np.flatnonzero(np.diff(np.concatenate([valid, [False]]).astype(np.int8)) == -1)
    end = np.minimum(np.append(begin[1:], len(least)) - 1, borders[np.searchsorted(borders, begin)]) if len(begin) else begin
    # the pick is the first position from there on with the least hash
    at, todo = begin.copy(), np.arange(len(begin))
    while len(todo):
        todo = todo[hashes[at[todo]] != least[begin[todo]]]
        at[todo] += 1
    # picked hashes are small ones, so they are mixed again to fall into all buckets alike
    return np.searchsorted(offsets, begin, side="right") - 1, at, mixed(full[at]), begin, end


def picked(batch: pa.RecordBatch, length: int, marked: bool = False) -> tuple[np.ndarray, ...]:
    """The picks of a batch: text, place in it, hash, first byte and number of bytes of the piece, and the piece's hash.

    ``marked``: only picks at the texts' ``places``; the pieces are hashed only then.
    """
    data, offsets = flat(batch.column("text"))
    if marked:
        places = batch.column("places")
        wanted = np.zeros(len(data) + 1, dtype=bool)
        wanted[np.repeat(offsets[:-1], np.asarray(places.value_lengths())) + np.asarray(places.flatten())] = True
    found = []
    for a, b in chunks(offsets):
        part, own = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        text, at, key, begin, end = picks(part, own, length)
        end = end + length
        if marked:
            text, at, key, begin, end = (x[wanted[offsets[a] + at]] for x in (text, at, key, begin, end))
        hashed = span_hashes(part, begin, end) if marked else begin.astype(U)
        found.append((text + a, at - own[text], key, begin - own[text], end - begin, hashed.view(np.int64)))
    kinds = (np.int64, np.int64, U, np.int64, np.int64, np.int64)
    return tuple(np.concatenate([np.zeros(0, kind), *x]) for kind, x in zip(kinds, zip(*found) if found else [()] * 6))


def ordered_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share ``length`` bytes with another, sorted, and the common prefix of each with the one before.

    Shorter common prefixes are of no interest and count as 0, so suffixes are
    grouped by a hash of their first ``length`` bytes and sorted in these groups.
    ``data`` has 8 bytes or more after the last end.
    """
    head = span_hashes(data, starts, starts + length)
    which = np.argsort(head)
    fresh = np.concatenate([[True], head[which[1:]] != head[which[:-1]], [True]])[: len(which) + 1]
    kept = ~(fresh[:-1] & fresh[1:])
    which, group = which[kept], np.cumsum(fresh[:-1])[kept]
    common = np.concatenate([[0], np.where(group[1:] == group[:-1], length, 0)])[: len(which)]
    words = np.ndarray(shape=(len(data) - 7,), dtype=">u8", buffer=data.tobytes(), strides=(1,))
    rest = np.arange(len(which))  # places in the order where suffixes are still equal to a neighbour
    depth = length
    while len(rest):
        own = which[rest]
        left = np.clip(ends[own] - starts[own] - depth, 0, 8)
        gone = ((8 - left) * 8 % 64).astype(U)
        word = np.where(left > 0, words[np.minimum(starts[own] + depth, len(words) - 1)].astype(U) >> gone << gone, U(0))
        order = np.lexsort((left, word, group[rest]))
        own, word, left = own[order], word[order], left[order]
        which[rest] = own
        same = group[rest[1:]] == group[rest[:-1]]
        shared = np.where(same, np.minimum(_equal_bytes(word[1:] ^ word[:-1]), np.minimum(left[1:], left[:-1])), 0)
        common[rest[1:]] += shared
        follows = np.concatenate([[False], shared == 8])
        group[rest] = np.cumsum(~follows) + len(group) * (depth + 1)
        rest = rest[follows | np.append(follows[1:], False)]
        depth += 8
    return which, common


def _equal_bytes(differ: np.ndarray) -> np.ndarray:
    """How many leading bytes are 0."""
    count = np.zeros(len(differ), dtype=np.int64)
    for k in range(8):
        count += differ >> U(56 - 8 * k) == 0
    return count


def repeat_intervals(common: np.ndarray, before: np.ndarray) -> list[tuple[int, int, int]]:
    """First, last and common prefix of each interval of suffixes whose members differ in the byte before.

    ``before`` is that byte, or -1 where a piece starts, which differs from all.
    """
    found: list[tuple[int, int, int]] = []
    if not len(common):
        return found
    stack = [[0, 0, -1]]  # common prefix, first suffix, byte before or -1
    previous = before.tolist()
    for i, shared in enumerate([*common.tolist()[1:], 0], 1):
        first, byte = i - 1, previous[i - 1]
        while stack[-1][0] > shared:
            size, first, own = stack.pop()
            byte = own if own == byte else -1
            if byte == -1:
                found.append((first, i - 1, size))
        if stack[-1][0] < shared:
            stack.append([shared, first, byte])
        elif stack[-1][2] != byte:
            stack[-1][2] = -1
    return found


def _spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray, homes: int) -> pa.Table:
    return to_homes(rows, {"starts": starts.astype(np.int32), "ends": ends.astype(np.int32), "groups": groups}, homes)


def _repeats(table: pa.Table, length: int, homes: int, nested: bool) -> pa.Table:
    """The repeats among the pieces of one bucket, by home."""
    keys, sizes, rows, starts, groups = (np.concatenate([np.zeros(0, np.int64), *(np.asarray(c.flatten()) for c in table.column(x).chunks)]).astype(np.int64)
                                         for x in ("keys", "sizes", "rows", "starts", "groups"))
    if table.column("bucket")[0].as_py() < 0:  # known to be repeated as a whole
        return _spans(rows, starts, starts + sizes, groups, homes)
    texts = [memoryview(text.as_buffer()) for text in table.column("text")]
    which = np.repeat(np.arange(len(texts)), np.concatenate([np.asarray(c.value_lengths()) for c in table.column("sizes").chunks]))
    at = np.cumsum(sizes) - sizes - (np.cumsum([0, *map(len, texts)])[which])
    # pieces of different anchors have nothing in common, so some anchors are searched at a time
    order = np.argsort(keys, kind="stable")
    first = runs(keys[order])
    part = (np.cumsum(sizes[order]) - sizes[order])[first] // PORTION
    cuts = np.append(first[runs(part)], len(order))
    found = []
    for own in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:])):
        bodies = [texts[k][a: a + n] for k, a, n in zip(which[own].tolist(), at[own].tolist(), sizes[own].tolist())]
        found.append(_search(bodies, sizes[own], groups[own], own, length, nested))
    own, offset, size, group = (np.concatenate(x) for x in zip(*found))
    return _spans(rows[own], starts[own] + offset, starts[own] + offset + size, group, homes)


def _search(bodies: list[memoryview], sizes: np.ndarray, groups: np.ndarray, names: np.ndarray, length: int, nested: bool) -> tuple[np.ndarray, ...]:
    """Repeats among some pieces: name of the piece, offset in it, size and group."""
    _, one, which, copies = np.unique(groups, return_index=True, return_inverse=True, return_counts=True)
    data = np.frombuffer(b"".join([*(bodies[k] for k in one.tolist()), bytes(8)]), dtype=np.uint8)
    at, sizes = np.cumsum(sizes[one]) - sizes[one], sizes[one]
    count = sizes - length + 1
    piece = np.repeat(np.arange(len(one)), count)
    offset = ramp(count)
    begin, end = at[piece] + offset, (at + sizes)[piece]
    order, common = ordered_suffixes(data, begin, end, length)
    before = np.where(offset[order] > 0, data[begin[order] - 1].astype(np.int64), -1)
    found = np.array(repeat_intervals(common, before), dtype=np.int64).reshape(-1, 3)
    if nested:
        members = found[:, 1] - found[:, 0] + 1
        member, size = order[np.repeat(found[:, 0], members) + ramp(members)], np.repeat(found[:, 2], members)
    else:
        longest = np.zeros(len(order), dtype=np.int64)
        for low, high, shared in found[np.argsort(found[:, 2], kind="stable")].tolist():
            longest[low: high + 1] = shared
        member, size = order[longest > 0], longest[longest > 0]
    whole = np.flatnonzero(copies > 1)  # equal pieces are one suffix each, and repeated up to their ends
    if not nested:  # nothing in such a piece is longer than itself
        other = copies[piece[member]] == 1
        member, size = member[other], size[other]
    piece, offset = np.concatenate([piece[member], whole]), np.concatenate([offset[member], np.zeros(len(whole), dtype=np.int64)])
    size = np.concatenate([size, sizes[whole]])
    group = span_hashes(data, at[piece] + offset, at[piece] + offset + size).view(np.int64)
    # every piece that the distinct one stands for
    order = np.argsort(which, kind="stable")
    first = np.cumsum(copies) - copies
    own = order[np.repeat(first[piece], copies[piece]) + ramp(copies[piece])]
    return names[own], *(np.repeat(x, copies[piece]) for x in (offset, size, group))


def crowded(rows: DataFrame, length: int) -> np.ndarray:
    """The anchors picked in more than ``CROWD`` places, sorted; there are few, as each takes that many pieces of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            keys, n = np.unique(picked(batch, length)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    found = rows.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") > CROWD)
    return np.sort(np.asarray(found.select("key").toArrow().column("key")).astype(np.int64).view(U))


def _crowded_spans(rows: DataFrame, crowd: np.ndarray, length: int, buckets: int) -> DataFrame:
    """Repeated windows that picked an anchor of ``crowd``, by home; windows in a row are one span."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 19):
            text, _, key, start, size, _ = picked(batch, length)
            text, start, size = (x[np.isin(key, crowd)] for x in (text, start, size))
            data, offsets = flat(batch.column("text"))
            count = size - length + 1
            text, place = np.repeat(text, count), np.repeat(start, count) + ramp(count)
            begin, row = offsets[text] + place, np.asarray(batch.column("row"))[text]
            yield send(span_hashes(data, begin, begin + length), row, row, place, SHARES * buckets, SURE)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, names, places in zip(*(batch.column(x).to_pylist() for x in ("home", "rows", "places"))):
                names, places = np.frombuffer(names, dtype=np.int64), np.frombuffer(places, dtype=np.int32)
                order = np.lexsort((places, names))
                names, places = names[order], places[order]
                fresh = np.concatenate([[True], (names[1:] != names[:-1]) | (places[1:] > places[:-1] + 1)])
                first, last = np.flatnonzero(fresh), np.flatnonzero(np.append(fresh[1:], True))
                yield from _spans(names[first], places[first], places[last] + length, np.zeros(len(first), dtype=np.int64), buckets).to_batches()

    sent = rows.mapInArrow(windows, SENT).groupBy("bucket")
    return sent.applyInArrow(lambda table: settle(table, SURE, buckets), FOUND).mapInArrow(spans, SPANS)


def repeats(rows: DataFrame, length: int, nested: bool = False) -> DataFrame:
    """``row, starts, ends, groups``: where each row's ``text`` has strings of ``length`` bytes or more that occur again.

    ``rows`` has ``row``, a 64-bit key of the row, and ``text``. Equal groups
    are equal strings. A repeat longer than a piece comes as several that
    overlap by ``length - 1`` bytes or more. A string that starts a longer repeat
    comes only as that one, unless ``nested``. Unless ``nested``, strings around an anchor
    with very many places have group 0.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be {GRAM + 8} bytes at least")
    buckets = bucket_count(rows.sparkSession)
    crowd = np.zeros(0, dtype=U) if nested else crowded(rows, length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, place, key, *_ = picked(batch, length)
            single = np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])])[: len(text)]
            single &= ~np.isin(key, crowd)
            text, place, key = text[single], place[single], key[single]
            row = np.asarray(batch.column("row"))[text]
            yield send(key, row, row, place, buckets, AGAIN)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, _, key, start, size, group = picked(batch, length, marked=True)
            data, offsets = flat(batch.column("text"))
            begin, row = offsets[text] + start, np.asarray(batch.column("row"))[text]
            _, one, which, copies = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
            known = copies[which] > 1
            bucket = ((key >> U(32)) * U(buckets) >> U(32)).astype(np.int64)
            alone = np.concatenate([one, np.flatnonzero(known)])
            bucket = np.concatenate([bucket[one], -1 - row[known] % buckets])
            order = np.argsort(bucket, kind="stable")
            bucket, alone = bucket[order], alone[order]
            first = runs(bucket)
            sizes = np.diff(np.append(first, len(bucket)))
            body = memoryview(data.tobytes())
            texts = [b"".join([body[a:b] for a, b in zip(begin[own].tolist(), (begin + size)[own].tolist())]) if bucket[k] >= 0 else b""
                     for k, own in zip(first.tolist(), np.split(alone, first[1:]))]
            columns = [list_column(x[alone], sizes) for x in (key.astype(np.uint32).view(np.int32), size.astype(np.int32), row, start.astype(np.int32), group)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), pa.array(texts, pa.binary()), *columns],
                                             ["bucket", "text", "keys", "sizes", "rows", "starts", "groups"])

    shared = settled(rows.mapInArrow(anchors, SENT), AGAIN)
    found = rows.join(shared, "row").mapInArrow(pieces, PIECES).groupBy("bucket").applyInArrow(lambda t: _repeats(t, length, buckets, nested), SPANS)
    if len(crowd):
        found = found.union(_crowded_spans(rows, crowd, length, buckets))
    return gathered(found, {"starts": np.int32, "ends": np.int32, "groups": np.int64})


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))


def repeat_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row for each occurrence of each repeat: ``id_col``, ``start``, ``length`` (bytes) and ``group``.

    Rows with the same group have the same string. Null and short texts have no
    occurrences; repeated rows of the input are occurrences of their own.
    """
    rows = _keyed(docs, id_col, text_col)
    found = rows.drop("text").join(repeats(rows, length, nested=True), "row")
    each = found.select("id", F.explode(F.array_distinct(F.arrays_zip("starts", "ends", "groups"))).alias("x"))
    return each.select(F.col("id").alias(id_col), F.col("x.starts").alias("start"), (F.col("x.ends") - F.col("x.starts")).alias("length"),
                       F.col("x.groups").alias("group"))


def cut_out(texts: pa.Array, starts: pa.Array, ends: pa.Array, whole_characters: bool) -> pa.StructArray:
    """Each text without the bytes of its spans, with their numbers."""
    data, offsets = flat(texts)
    removed = np.zeros(len(data) + 1, dtype=np.int32)
    base = np.repeat(offsets[:-1], starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    np.add.at(removed, base + np.asarray(starts.flatten()), 1)
    np.add.at(removed, base + np.asarray(ends.flatten()), -1)
    removed = np.cumsum(removed[:-1]) > 0
    if whole_characters and len(data):
        first = np.flatnonzero(data & 0xC0 != 0x80)
        removed = np.repeat(np.logical_and.reduceat(removed, first), np.diff(np.append(first, len(data))))
    begins = removed & ~np.concatenate([[False], removed])[: len(removed)]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = removed[borders]
    gone = np.concatenate([[0], np.cumsum(removed)])[offsets]
    spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
    kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets - gone), pa.py_buffer(data[~removed])])
    columns = [pa.array(np.diff(offsets)), pa.array(np.diff(gone)), pa.array(np.diff(spans)), kept.cast(pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept"])


def cut(docs: DataFrame, id_col: str, text_col: str, length: int, whole_characters: bool) -> DataFrame:
    """``doc``, a struct of the columns of ``docs``, and ``cut``: ``n_bytes, n_removed, n_spans, kept``."""

    @F.arrow_udf(StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
    def spans_out(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in parts:
            slices = [cut_out(*(x[k: k + 1000] for x in columns), whole_characters) for k in range(0, len(columns[0]), 1000)]
            yield pa.concat_arrays(slices) if slices else cut_out(*columns, whole_characters)

    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("row"))
    found = whole.join(repeats(_keyed(docs, id_col, text_col), length), "row", "left")
    return found.select("doc", spans_out(F.col("doc")[text_col], "starts", "ends").alias("cut"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that start anywhere else as well.

    All occurrences go, the first included, and texts are judged as they came.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``kept`` (binary, as a span may end inside a character); other columns
    are dropped. A null text is empty; repeated rows repeat each other's strings.
    """
    slim = docs.select(id_col, text_col)
    return cut(slim, id_col, text_col, length, whole_characters=False).select(F.col("doc")[id_col].alias(id_col), "cut.*")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with what ``remove_repeats`` finds cut out of the texts, but for characters that a span covers in part.

    All rows and columns stay; a null text becomes empty.
    """
    out = cut(docs, id_col, text_col, length, whole_characters=True)
    return out.select(F.col("doc").withField(f"`{text_col}`", F.col("cut.kept").cast("string")).alias("doc")).select("doc.*")
