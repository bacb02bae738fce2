"""Texts of an Arrow batch as flat NumPy arrays: bytes, words, and hashes of both.

All functions work on many texts at once. A text is a slice of one byte array,
given by ``offsets`` (text ``i`` is ``data[offsets[i]:offsets[i + 1]]``); null
texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers = [np.ones(1, dtype=U), np.ones(1, dtype=U)]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of a string column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text, one text at least."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.nan_to_num(column.cast(pa.large_binary()).fill_null(b"").to_pandas().str.len().to_numpy(float))
        part = (np.cumsum(sizes) // most).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def chunks(offsets: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes, whose arrays stay in a processor's cache."""
    part = offsets[1:] // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64 for ``i < n``."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, dtype=U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all bits; one value for each value."""
    h = h ^ (h >> U(30))
    h *= U(0xBF58476D1CE4E5B9)
    h ^= h >> U(27)
    h *= U(0x94D049BB133111EB)
    h ^= h >> U(31)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, equal for equal bytes.

    Works on stretches of about ``most`` bytes, so that memory doesn't follow the size of ``data``.
    """
    if len(starts) and (starts[1:] < starts[:-1]).any():
        order = np.argsort(starts)
        out = np.empty(len(starts), dtype=U)
        out[order] = span_hashes(data, starts[order], ends[order], most)
        return out
    out = np.empty(len(starts), dtype=U)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data) + most, most)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = starts[a], max(ends[a:b].max(), starts[b - 1])
        up, down = powers(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=U)
        np.cumsum((data[low:high].astype(U) + U(1)) * up[:-1], out=sums[1:])
        first, last = starts[a:b] - low, ends[a:b] - low
        out[a:b] = (sums[last] - sums[first]) * down[first]
    return mixed(out)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=U)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=U)
    np.cumsum((data.astype(U) + U(1)) * up[:-1], out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * down[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ASCII white space), and each text's first word's number."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(WHITE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[1:-1][borders]
    stops[borders - 1] = inside[1:-1][borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column of consecutive slices of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def runs_of_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``counts[i]`` consecutive rows of ``values`` each."""
    out = np.zeros((len(counts), *values.shape[1:]), dtype=np.int64)
    some = counts > 0
    if some.any():
        out[some] = np.add.reduceat(values, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
    return out


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow binary column of the raw bytes of consecutive slices of ``values``."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def raw_values(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of a column that ``binary_column`` made, in one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
