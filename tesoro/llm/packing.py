"""Packs tokenized documents into training sequences of several lengths.

Hierarchical multi-length packing: a document goes to the tier of context
lengths that fits it, each tier is packed on its own, and what stays open in a
long window is filled from shorter tiers. Sequences of a tier below the longest
leave only when they are exactly full, so they need no padding; a task pads
one sequence at most.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_letters, digits, punctuation
from struct import pack as pack_numbers
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesoro.llm.arrays import blocks, list_column
from tesoro.operators.joins import checked_broadcast
from tesoro.session import checkpointed

NUMBERS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "tier_place"]


class Letters(dict):
    """For each letter, by its number, what a tokenizer's model is shown; a blank for characters that don't stay within a word."""

    def __init__(self, tokenizer) -> None:
        self.normal, self.split = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, number: int) -> str:
        word = f"a{chr(number)}a"
        word = self.normal.normalize_str(word) if self.normal else word
        pieces = [piece for piece, _ in self.split.pre_tokenize_str(word)] if self.split else [word]
        whole = len(pieces) == 1 and len(pieces[0]) > 2 and pieces[0][0] == pieces[0][-1] == "a"
        self[number] = pieces[0][1:-1] if whole else " "
        return self[number]


class WordEncoder:
    """Token ids of texts by a tokenizer whose words don't depend on each other, with a bounded store of words seen.

    Ids are bytes of little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.model, self.letters, self.ids = self.tokenizer.model, Letters(self.tokenizer), {}
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # whether words of letters alone can go to the model as they are, since no special name is within one
        self.direct = all(" " in name.translate(self.letters) for name in special)
        # whether capitals make no difference and words end at signs and digits; special names are not such words
        self.plain = all("<" in name for name in special) and all(self.letters[ord(x)] == x.lower() for x in ascii_letters) \
            and all(self.letters[ord(x)] == " " for x in punctuation + digits)

    def learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            # letters that would be composed are not shown one by one
            shown = word.translate(self.letters) if self.direct and is_normalized("NFC", word) else ""
            if shown and " " not in shown:
                ids = [token.id for token in self.model.tokenize(shown)]
                self.ids[word] = pack_numbers(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        for word, code in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.ids[word] = pack_numbers(f"<{len(code.ids)}I", *code.ids)

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        self.learn(list(set(words).difference(self.ids)))
        return pa.array(map(self.ids.__getitem__, words), pa.large_binary(), size=len(words))

    def without_signs(self, words: pa.Array) -> pa.Array:
        """The ids of each word, looked up for its letters and the signs behind them, so that fewer words are new."""
        lowered = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        # common letters only: some others end in a mark once they are normalised, which stays with the signs behind it
        spaced = pc.replace_substring_regex(lowered, r"([A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-ωА-я])([!-@\[-`{-~])", r"\1 \2")
        return by_parts(pc.if_else(pc.match_substring(words, "<"), words, spaced), self.look_up)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        if len(self.ids) > self.most:
            self.ids = {}
        return by_parts(texts, self.without_signs if self.plain else self.look_up)


def by_parts(texts: pa.Array, ids_of: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The ids of each text from those of its distinct parts between white space."""
    parts = pc.ascii_split_whitespace(texts)  # with empty parts at white space on the edges, which have no ids
    distinct = parts.flatten().dictionary_encode()
    ids = ids_of(distinct.dictionary).take(distinct.indices)
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), pa.scalar(b"", ids.type))


@lru_cache(maxsize=1)
def encoder_for(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words are looked up once."""
    return WordEncoder(tokenizer_path)


class Packer:
    """Packs the documents of one task. ``put`` and ``close`` return full sequences: a tier and its pieces.

    A piece is ``(document, start, length)``. What waits is less than one
    window for each tier.
    """

    def __init__(self, tiers: list[int]) -> None:
        self.tiers = sorted(tiers)
        self.waiting = {tier: deque() for tier in self.tiers}
        self.size = dict.fromkeys(self.tiers, 0)

    def put(self, document: int, length: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            yield longest, [(document, start, longest)]
            start += longest
        if length == start:
            return
        tier = next(t for t in self.tiers if t >= length - start)
        self.waiting[tier].append((document, start, length - start))
        self.size[tier] += length - start
        while self.size[tier] >= tier:
            yield tier, self.take(tier, tier)

    def take(self, tier: int, room: int) -> list[tuple[int, int, int]]:
        """Pieces of ``room`` tokens in all, or all there are; the last is cut where it has to be."""
        pieces = []
        while room and self.waiting[tier]:
            document, start, length = self.waiting[tier].popleft()
            part = min(length, room)
            pieces.append((document, start, part))
            if part < length:
                self.waiting[tier].appendleft((document, start + part, length - part))
            room -= part
            self.size[tier] -= part
        return pieces

    def close(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """What is left, longest windows first, their gaps filled from shorter tiers."""
        longest = self.tiers[-1]
        while any(self.size.values()):
            pieces, room = [], longest
            for tier in reversed(self.tiers):
                more = self.take(tier, room)
                pieces += more
                room -= sum(p[2] for p in more)
            yield longest, pieces


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         tiers: tuple[int, ...] = (512, 1024, 2048, 4096), with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a packed sequence.

    A document is the ids of its text by the tokenizer at ``tokenizer_path``,
    whose words must be separate at white space, and then ``end_id``. Each of its
    tokens lies in one piece. Returns ``id_col``, ``start`` (tokens of the document
    before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``tier`` (the sequence's
    padded length), ``tier_place`` (the sequence's place among those of its tier and task)
    and ``ids`` unless ``with_ids`` is false. Null and empty texts are a
    document of one token; repeated rows are packed each; other columns are dropped.
    Nothing is shuffled: a task packs the rows it reads and pads one sequence at most.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", *NUMBERS, *(["ids"] if with_ids else [])]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(tokenizer_path), Packer(list(tiers))
        number = TaskContext.get().partitionId() << 32
        made = dict.fromkeys(tiers, 0)
        held: dict[int, list] = {}  # waiting documents: id, tokens, and how many of them are still to be packed
        count = 0

        def rows(sequences: Iterator) -> Iterator[tuple]:
            nonlocal number
            for tier, pieces in sequences:
                offset = 0
                for document, start, length in pieces:
                    own = held[document]
                    ids = own[1][start: start + length]
                    yield own[0], ids, start, length, zlib.crc32(ids), len(own[1]), number, offset, tier, made[tier]
                    offset += length
                    own[2] -= length
                    if not own[2]:
                        del held[document]
                made[tier] += 1
                number += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            ids, tokens, *numbers = zip(*found)
            columns = [pa.array(ids, id_type), *(pa.array(x, pa.int64()) for x in numbers)]
            if with_ids:
                columns.append(list_column(np.concatenate(tokens), np.array(numbers[1])))
            return pa.RecordBatch.from_arrays(columns, names)

        id_type = None
        end = pack_numbers("<I", end_id)
        for batch in blocks(batches, "text", 8 << 20):
            id_type = batch.column("id").type
            found = []
            for name, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").fill_null("")).to_pylist()):
                ids = np.frombuffer(ids + end, dtype="<i4")
                held[count] = [name, ids, len(ids)]
                found.extend(rows(packer.put(count, len(ids))))
                count += 1
            if found:
                yield batch_of(found)
        if last := list(rows(packer.close())):
            yield batch_of(last)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join([f"id {kind}", *(f"{name} bigint" for name in NUMBERS), *(["ids array<int>"] if with_ids else [])])
    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_col)


def with_step_groups(pieces: DataFrame, step_tokens: int = 1 << 19) -> DataFrame:
    """Packed pieces with ``step_group`` in place of ``tier_place``.

    Sequences of one tier that make up ``step_tokens`` tokens are a group, so that all steps of training take
    the same work but for the last of each tier. Their numbers run on over all tasks. ``pieces`` is read twice, so
    it is kept in the checkpoint folder.
    """
    pieces = checkpointed(pieces)
    task = F.shiftright("sequence_id", 32)
    counts = pieces.groupBy("tier", task.alias("task")).agg((F.max("tier_place") + 1).alias("n"))
    before = F.sum("n").over(Window.partitionBy("tier").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = checked_broadcast(counts.select("tier", "task", F.coalesce(before, F.lit(0)).alias("before")))
    group = F.floor((F.col("before") + F.col("tier_place")) * F.col("tier") / step_tokens)
    # tiers are lengths, so a group's number and its tier make up a number of their own
    joined = pieces.withColumn("task", task).join(starts, ["tier", "task"])
    return joined.withColumn("step_group", F.shiftleft(group, 24) + F.col("tier")).select(*(c for c in pieces.columns if c != "tier_place"), "step_group")


def default_tokenizer() -> str:
    """The word-wise BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
