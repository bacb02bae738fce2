"""Encodes texts with a SentencePiece BPE model, leaving out merges at random but reproducibly.

Byte-pair merging takes the best pair of neighbours from an agenda again and again. With dropout
each candidate is skipped if a keyed hash of it falls below the dropout rate, so
a word comes out in varied pieces, all of which decode to the same text. The key is
that of the word's place in its text, so every occurrence is drawn anew. Words repeat, so
the segmentation without dropout is stored with its merges, and only the occurrences
that skip one of these are merged on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.llm.arrays import U, blocks, list_column, mixed, ramp
from tesoro.llm.vocabulary import WordNumbers

UNITS = re.compile(r" *[^ \n]+| +|\n")  # no piece of the model reaches over these borders
CHARACTERS = 0x110000
SPREAD, STIR = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
NONE = np.int32(2**31 - 1)


def skipped(drawn: np.ndarray, candidate: np.ndarray, rate: float) -> np.ndarray:
    """Whether an occurrence with this key leaves out a merge, named by ``(start << 20) + end``."""
    h = (drawn ^ candidate.astype(U)) * U(SPREAD)
    return (h ^ h >> U(32)) * U(STIR) >> U(32) < U(int(rate * 2**32))


class Pieces:
    """The model's pieces with plain spaces, in the order in which they are merged, and their bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.byte = [0] * 256
        self.id: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.bytes = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace("▁", " ")
                self.id[piece], self.rank[piece], self.bytes[i] = i, -model.get_score(i), piece.encode()

    def number_symbols(self) -> None:
        """Tables for ``split_short``: characters are symbols by their code points, longer pieces follow in order of merging."""
        merged = sorted((piece for piece in self.id if len(piece) > 1), key=self.rank.__getitem__)
        symbol = {piece: CHARACTERS + k for k, piece in enumerate(merged)}
        symbol |= {piece: ord(piece) for piece in self.id if len(piece) == 1}
        self.symbol_id = np.full(CHARACTERS + len(merged), -1, dtype=np.int32)
        self.symbol_id[list(symbol.values())] = [self.id[piece] for piece in symbol]
        pairs = {symbol[piece[:k]] << 32 | symbol[piece[k:]]: place for place, piece in enumerate(merged)
                 for k in range(1, len(piece)) if piece[:k] in symbol and piece[k:] in symbol}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.place = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int32)

    def split_all(self, units: list[str], rate: float, drawn: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """``split`` of every unit, some at a time: which units, their ids in a row, how many each has, and the same of their merges."""
        sizes = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le"), dtype=np.uint32)
        strange = np.logical_or.reduceat(self.symbol_id[codes] < 0, np.cumsum(sizes) - sizes) if units else sizes > 0
        alone = strange | (sizes > 63)
        for k in np.flatnonzero(alone).tolist():
            ids, merges = self.split(units[k], rate, int(drawn[k]))
            yield np.array([k]), np.array(ids, dtype=np.int32), np.array([len(ids)]), np.array(merges, dtype=np.int64), np.array([len(merges)])
        short = np.flatnonzero(~alone)
        short = short[np.argsort(sizes[short], kind="stable")]
        for own in np.split(short, range(4096, len(short), 4096)):
            if len(own):
                yield own, *self.split_short([units[k] for k in own.tolist()], rate, drawn[own])

    def split_short(self, units: list[str], rate: float, drawn: np.ndarray) -> tuple[np.ndarray, ...]:
        """``split`` of units of up to 63 characters that the model knows, one merge in each of them at a time.

        Arrays have a row for each place in a unit and a column for each unit.
        """
        sizes = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        width, every = int(sizes.max()), np.arange(len(units))
        symbol = np.zeros((width + 1, len(units)), dtype=np.int64)
        symbol[ramp(sizes), np.repeat(every, sizes)] = np.frombuffer("".join(units).encode("utf-32-le"), dtype=np.uint32)
        after = np.repeat(np.arange(1, width + 2)[:, None], len(units), axis=1)
        before = after - 2
        agenda = np.full((width, len(units)), NONE)
        merged = [(every[:0], every[:0])]

        def offer(i: np.ndarray, unit: np.ndarray) -> None:
            middle = after[i, unit]
            pair = symbol[i, unit] << 32 | symbol[middle, unit]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[at] == pair
            if rate:
                known &= ~skipped(drawn[unit], (i << 20) + after[np.minimum(middle, width), unit], rate)
            agenda[i, unit] = np.where(known, self.place[at] << 6 | i, NONE)

        offer(ramp(sizes), np.repeat(every, sizes))
        while len(unit := np.flatnonzero((best := agenda.min(axis=0)) < NONE)):
            best = best[unit]
            i = (best & 63).astype(np.int64)
            middle = after[i, unit]
            end = after[middle, unit]
            if not rate:
                merged.append((unit, (i << 20) + end))
            symbol[i, unit], symbol[middle, unit] = CHARACTERS + (best >> 6), 0
            after[i, unit], before[end, unit], agenda[middle, unit] = end, i, NONE
            offer(i, unit)
            left = before[i, unit]
            offer(left[left >= 0], unit[left >= 0])
        there = symbol.T > 0
        unit, merges = (np.concatenate(x) for x in zip(*merged))
        return self.symbol_id[symbol.T[there]], there.sum(axis=1), merges[np.argsort(unit, kind="stable")], np.bincount(unit, minlength=len(units))

    def split(self, unit: str, rate: float, drawn: int) -> tuple[list[int], list[int]]:
        """Ids of one unit, and its merges if none is left out; ``drawn`` decides which are."""
        rank, size = self.rank, len(unit)
        after = list(range(1, size + 1))  # where the symbol that starts here ends; 0 if none does
        before = list(range(-1, size - 1))  # where the symbol before this one starts
        agenda = [(rank[pair], i, i + 2) for i in range(size - 1) if (pair := unit[i: i + 2]) in rank]
        heapify(agenda)
        merges, below = [], int(rate * 2**32)
        while agenda:
            _, i, end = heappop(agenda)
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:
                continue
            if rate:
                h = (drawn ^ (i << 20) + end) * SPREAD & 0xFFFFFFFFFFFFFFFF
                if ((h ^ h >> 32) * STIR & 0xFFFFFFFFFFFFFFFF) >> 32 < below:
                    continue
            else:
                merges.append((i << 20) + end)
            after[i], after[middle] = end, 0
            if end < size:
                before[end] = i
                if (pair := unit[i: after[end]]) in rank:
                    heappush(agenda, (rank[pair], i, after[end]))
            if i and (pair := unit[before[i]: end]) in rank:
                heappush(agenda, (rank[pair], before[i], end))
        ids, i, known = [], 0, self.id
        while i < size:
            piece = unit[i: after[i]]
            if piece in known:
                ids.append(known[piece])
            else:
                ids += [self.byte[b] for b in piece.encode()]
            i = after[i]
        return ids, merges

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, exactly."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode()


class Lists:
    """Lists of numbers in one array that grows."""

    def __init__(self, kind: type) -> None:
        self.first, self.size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.values, self.used = np.zeros(1 << 20, dtype=kind), 0

    def extend(self, more: int) -> None:
        """Room for the places of ``more`` lists, which are not there yet."""
        self.first = np.concatenate([self.first, np.full(more, -1)])
        self.size = np.concatenate([self.size, np.zeros(more, dtype=np.int64)])

    def put(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Adds lists, given in a row, and returns where each starts."""
        if self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(max(len(self.values), len(values)), dtype=self.values.dtype)])
        self.values[self.used: self.used + len(values)] = values
        self.used += len(values)
        return self.used - len(values) + np.cumsum(sizes) - sizes


class DropoutEncoder:
    """Encodes many texts, keeping the segmentations without dropout of words seen."""

    def __init__(self, pieces: Pieces, rate: float) -> None:
        self.pieces, self.rate = pieces, rate
        pieces.number_symbols()
        self.units = WordNumbers(self.learn, self.forget, most=200_000, split=lambda text: UNITS.findall(" " + text) if text else [])
        self.forget()

    def forget(self) -> None:
        self.texts: list[str] = []
        self.ids, self.merges = Lists(np.int32), Lists(np.int64)

    def learn(self, units: list[str]) -> None:
        """Adds the segmentations of new words to the store."""
        known = len(self.texts)
        self.texts += units
        self.ids.extend(len(units))
        self.merges.extend(len(units))
        for own, *found in self.pieces.split_all(units, 0, np.zeros(len(units), dtype=U)):
            for lists, values, sizes in ((self.ids, *found[:2]), (self.merges, *found[2:])):
                lists.first[known + own], lists.size[known + own] = lists.put(values, sizes), sizes

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has; equal texts with equal keys get equal ids."""
        found = self.units.of(texts)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        units = np.concatenate([np.zeros(0, dtype=np.int64), *found])
        first, sizes, kept = self.ids.first[units], self.ids.size[units], self.ids.used
        if self.rate:
            drawn = mixed(ramp(counts).astype(U) + np.repeat(keys.astype(np.int64).view(U), counts))
            varied = self.varied(units, drawn)
            for own, ids, size, *_ in self.pieces.split_all([self.texts[k] for k in units[varied].tolist()], self.rate, drawn[varied]):
                first[varied[own]], sizes[varied[own]] = self.ids.put(ids, size), size
        self.ids.used = kept  # what single occurrences have is not stored
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids.values[np.repeat(first, sizes) + ramp(sizes)], np.diff(ends)

    def varied(self, units: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        """The occurrences that skip a merge of their word's stored segmentation."""
        out = np.zeros(len(units), dtype=bool)
        for a in range(0, len(units), 1 << 15):
            own = units[a: a + (1 << 15)]
            sizes = self.merges.size[own]
            which = np.repeat(np.arange(a, a + len(own)), sizes)
            merges = self.merges.values[np.repeat(self.merges.first[own], sizes) + ramp(sizes)]
            out[which[skipped(drawn[which], merges, self.rate)]] = True
        return np.flatnonzero(out)


@lru_cache(maxsize=1)
def encoder_for(model_path: str, rate: float) -> DropoutEncoder:
    """One encoder for all tasks of a Python worker, so that words are split once."""
    return DropoutEncoder(Pieces(model_path), rate)


def encoded(docs: DataFrame, model_path: str, rate: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the text in pieces of the model at ``model_path``, merges left out at ``rate``.

    Each occurrence of a word is drawn by itself. The same seed gives the same ids wherever a row is processed; a rate of 0
    gives the model's own segmentation. A null text has null ids, an empty one none.
    Repeated rows get equal ids; other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"))
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model_path, rate)
        for batch in blocks(batches, "text", 1 << 20):
            ids = list_column(*encoder.encode(batch.column("text").fill_null("").to_pylist(), np.asarray(batch.column("key"))))
            null = batch.column("text").is_null()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pc.if_else(null, pa.scalar(None, ids.type), ids)], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decoded(rows: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with ``text_col`` decoded from ``ids_col``; null ids give a null text."""
    names = [name for name in rows.columns if name != text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            ids = batch.column(ids_col)
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            flat = np.asarray(ids.flatten())
            texts = [pieces.decode(flat[a:b]) if known else None for a, b, known in zip(ends[:-1].tolist(), ends[1:].tolist(), ids.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, text_col])

    schema = ", ".join(f"`{n}` {rows.schema[n].dataType.simpleString()}" for n in names)
    return rows.select(*(f"`{n}`" for n in names)).mapInArrow(decode, f"{schema}, `{text_col}` string")
