"""Scores texts by how much better a model of wanted texts predicts them than one of all texts.

Both are bigram models over one vocabulary: the words that occur ``least`` times or
more in the whole corpus, and a class for each kind of other word. The background is
counted over every text and the target over every wanted one, and both are smoothed
alike. A text's score is the mean difference of the two losses per word.

Vocabulary and counts grow with the corpus, so no task and not the driver holds
them whole. Texts are kept in blocks of word numbers. A block asks for the totals of
its own words, then of its own pairs of words, then of what follows its words: each
question goes to the bucket of its key, which adds up what all blocks have and answers
each of them. The blocks themselves stay where they are, in a bucketed table, and only
questions and answers are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.llm.arrays import U, blocks, mixed
from tesoro.llm.routing import bucket_count, runs
from tesoro.llm.vocabulary import WordNumbers
from tesoro.session import checkpointed, new_run_dir

#: Classes: the start of a text, then words outside the vocabulary by kind. ALL stands for the whole corpus.
START, PLAIN, CAPITALS, DIGITS, SYMBOLS, ALL = range(6)
DISCOUNT = 0.75
FEW = 1_000_000  # ids of wanted texts up to which each task gets them all
SHELF = 3  # 2 ** SHELF blocks of a task share a file and a group, so that there are few small files
ASKED = "bucket int, block bigint, size int, keys binary, counts binary"
TOLD = "step int, block bigint, bucket int, size int, totals binary"


def kind_of(word: bytes) -> int:
    text = word.decode()
    if any(c.isdigit() for c in text):
        return DIGITS
    if sum(not c.isalpha() for c in text) > 1:
        return SYMBOLS
    return CAPITALS if len(text) > 1 and text.isupper() else PLAIN


def word_key(word: bytes) -> int:
    """A hash of the word with its kind in the last three bits."""
    return xxhash.xxh64_intdigest(word) & ~7 | kind_of(word)


def packed(values: np.ndarray) -> bytes:
    """Numbers in little space if most are small: all first bytes, then all second ones, and so on, compressed."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(body: bytes, kind: type, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, dtype=kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(body, size * width, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(-1)


def packed_keys(keys: np.ndarray) -> bytes:
    """``packed`` differences, which are small where keys are sorted."""
    return packed(np.diff(keys, prepend=U(0)))


def unpacked_keys(body: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpacked(body, U, size), dtype=U)


def numbered(rows: DataFrame) -> DataFrame:
    """Texts in blocks, some to a ``shelf``: their ``ids``, numbers of words (``sizes``), whether ``wanted``, the words as numbers (``codes``) and the ``keys`` of these."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, dtype=U)

        def learn(words: list[bytes]) -> None:
            nonlocal known
            known = np.concatenate([known, np.array([word_key(word) for word in words], dtype=U)])

        def forget() -> None:
            nonlocal known
            known = known[:0]

        words, block = WordNumbers(learn, forget), TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text", 8 << 20):
            found = words.of(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist())
            used, codes, n = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *found]), return_inverse=True, return_counts=True)
            order = np.lexsort((known[used], -n))  # frequent words have small numbers
            place = np.empty(len(used), dtype=np.int32)
            place[order] = np.arange(len(used))
            sizes = np.array([len(x) for x in found], dtype=np.int32)
            wanted = np.array(batch.column("wanted").to_pylist(), dtype=bool)
            bodies = [pa.array([x], pa.binary()) for x in (sizes.tobytes(), wanted.tobytes(), packed(place[codes]), packed_keys(known[used[order]]))]
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
            yield pa.RecordBatch.from_arrays([pa.array([block >> SHELF]), pa.array([block]), ids, *bodies, pa.array([len(used)], pa.int32())],
                                             ["shelf", "block", "ids", "sizes", "wanted", "codes", "keys", "n_keys"])
            block += 1

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(number, f"shelf bigint, block bigint, ids array<{kind}>, sizes binary, wanted binary, codes binary, keys binary, n_keys int")


def dealt(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which keys are sent, and 56 bits of a hash of each, in this order."""
    hashes = mixed(keys)
    order = np.argsort(hashes)
    return order, hashes[order] >> U(8)


def ask(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """A block's different keys with its counts of each (a row for each kind of count), as one row for each bucket."""
    order, hashes = dealt(keys)
    bucket = ((hashes >> U(24)) * U(buckets) >> U(32)).astype(np.int32)
    first = runs(bucket)
    cuts = np.append(first, len(order)).tolist()
    counts = counts[:, order].astype(np.int32)
    bodies = [pa.array([f(x[..., a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for f, x in ((packed_keys, hashes), (packed, counts))]
    return pa.table([bucket[first], np.full(len(first), block), np.diff(cuts).astype(np.int32), *bodies], names=["bucket", "block", "size", "keys", "counts"])


def answered(asked: DataFrame, step: int, kinds: int) -> DataFrame:
    """The totals of each key over all blocks, for each block that asked; the last is 1 for one of these blocks and 0 for the others."""

    def answer(table: pa.Table) -> pa.Table:
        sizes = np.asarray(table.column("size"))
        keys = np.concatenate([unpacked_keys(x, n) for x, n in zip(table.column("keys").to_pylist(), sizes.tolist())])
        counts = np.concatenate([unpacked(x, np.int32, kinds * n).reshape(kinds, n) for x, n in zip(table.column("counts").to_pylist(), sizes.tolist())], axis=1)
        order = np.argsort(keys, kind="stable")
        first = runs(keys[order])
        each = np.diff(np.append(first, len(keys)))
        totals = np.zeros((kinds + 1, len(keys)), dtype=np.int64)
        for total, count in zip(totals, counts):
            total[order] = np.repeat(np.add.reduceat(count[order], first, dtype=np.int64), each)
        totals[-1, order[first]] = 1
        bodies = [packed(x) for x in np.split(totals, np.cumsum(sizes)[:-1], axis=1)]
        return pa.table({"step": np.full(len(sizes), step, dtype=np.int32), "block": table.column("block"), "bucket": table.column("bucket"),
                         "size": sizes, "totals": pa.array(bodies, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, TOLD)


class Block:
    """A block of texts with the answers it has so far."""

    def __init__(self, table: pa.Table, told: pa.Table | None, buckets: int, least: int) -> None:
        row = {name: table.column(name)[0].as_py() for name in ("block", "sizes", "wanted", "codes", "keys", "n_keys")}
        self.name, self.ids, self.buckets = row["block"], table.column("ids").combine_chunks().flatten(), buckets
        self.sizes, keys = np.frombuffer(row["sizes"], dtype=np.int32), unpacked_keys(row["keys"], row["n_keys"])
        self.codes = unpacked(row["codes"], np.int32, int(self.sizes.sum())).astype(np.int64)
        self.wanted = np.repeat(np.frombuffer(row["wanted"], dtype=bool), self.sizes)
        self.words = keys
        if told is None:
            return
        self.told = sorted(told.to_pylist(), key=lambda x: (x["step"], x["bucket"]))
        n, self.target, self.first_here = self.totals(0, keys, 2)
        self.common = n >= least
        # classes of this block: those of other words, then its words, of which rare ones are not used
        self.keys = np.concatenate([np.arange(ALL, dtype=U), keys])
        own = np.where(self.common, np.arange(len(keys)) + ALL, (keys & U(7)).astype(np.int64))[self.codes]
        before = np.concatenate([[START], own[:-1]])
        before[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = START
        pairs, self.which = np.unique(before * len(self.keys) + own, return_inverse=True)
        self.before, self.own = pairs // len(self.keys), pairs % len(self.keys)
        self.pairs = mixed(mixed(self.keys[self.before] + U(1)) + self.keys[self.own])
        self.counts = np.stack([np.bincount(self.which), np.bincount(self.which[self.wanted], minlength=len(pairs))])
        self.used = np.concatenate([np.arange(ALL), np.flatnonzero(self.common) + ALL])

    def totals(self, step: int, keys: np.ndarray, kinds: int) -> np.ndarray:
        """What was told of these keys, a row for each kind of count and one for whether this block stands for the key."""
        parts = [unpacked(x["totals"], np.int64, x["size"] * (kinds + 1)).reshape(kinds + 1, -1) for x in self.told if x["step"] == step]
        out = np.empty((kinds + 1, len(keys)), dtype=np.int64)
        if len(keys):
            out[:, dealt(keys)[0]] = np.concatenate(parts, axis=1)
        return out

    def ask_words(self) -> pa.Table:
        counts = [np.bincount(x, minlength=len(self.words)) for x in (self.codes, self.codes[self.wanted])]
        return ask(self.name, self.words, np.stack(counts), self.buckets)

    def ask_pairs(self) -> pa.Table:
        return ask(self.name, self.pairs, self.counts, self.buckets)

    def asked_classes(self) -> np.ndarray:
        return np.append(self.keys[self.used], U(ALL))

    def ask_classes(self) -> pa.Table:
        """For each class how often it occurs, how often a word follows it, and how many different ones do, in all and in wanted texts."""
        _, target, here = self.totals(1, self.pairs, 2)
        sums = [(self.own, x) for x in self.counts] + [(self.before, x) for x in (*self.counts, here, here * (target > 0))]
        counts = np.stack([np.bincount(at, x, minlength=len(self.keys))[self.used] for at, x in sums])
        here = self.first_here * self.common
        whole = [*self.counts.sum(axis=1), here.sum(), (here * (self.target > 0)).sum(), 0, 0]
        return ask(self.name, self.asked_classes(), np.column_stack([counts, whole]), self.buckets)

    def losses(self) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-likelihood of the second of each pair after the first, in the target and the background model.

        By absolute discounting down to word frequencies and equal chances.
        """
        pairs, found = self.totals(1, self.pairs, 2), self.totals(2, self.asked_classes(), 6)
        classes = np.zeros((6, len(self.keys)))
        classes[:, self.used] = found[:6, :-1]
        size, out = found[2, -1] + ALL, []
        for k in (1, 0):
            single, after, followers = classes[k], classes[2 + k], classes[4 + k]
            total, seen = found[k, -1], found[2 + k, -1] + (single[:ALL] > 0).sum()
            base = (np.maximum(single - DISCOUNT, 0) + DISCOUNT * seen / size) / total if total else np.full(len(single), 1 / size)
            n = np.maximum(after, 1)
            rest = np.where(after > 0, DISCOUNT * followers / n, 1.0)
            out.append(-np.log(np.maximum(pairs[k] - DISCOUNT, 0) / n[self.before] + rest[self.before] * base[self.own]))
        return out[0], out[1]

    def scores(self) -> pa.Table:
        some = self.sizes > 0
        mean = np.zeros((2, len(self.sizes)))
        if some.any():
            first = (np.cumsum(self.sizes) - self.sizes)[some]
            for out, loss in zip(mean, self.losses()):
                out[some] = np.add.reduceat(loss[self.which], first) / self.sizes[some]
        columns = [pa.array(x, mask=~some) for x in (*mean, mean[1] - mean[0])]
        return pa.table([self.ids, pa.array(self.sizes.astype(np.int64)), *columns], names=["id", "n_words", "target_loss", "background_loss", "score"])


def scored(docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3) -> DataFrame:
    """``id_col``, ``n_words``, ``target_loss``, ``background_loss`` and ``score`` (background less target, in nats per word).

    ``wanted`` has the ids of texts to resemble, which all make the target model. Words
    that occur fewer than ``least`` times are told apart by kind only. Higher scores are more like
    the wanted texts. A text without words (or null) has null losses; repeated rows are
    scored alike and counted each; other columns are dropped. Blocks and totals are kept in
    the session's checkpoint folder; a table of the session's catalog points to them while this runs.
    """
    spark = docs.sparkSession
    buckets, name = bucket_count(spark), f"text_blocks_{uuid.uuid4().hex}"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = wanted.select(F.col(id_col).alias("id")).dropna().distinct().withColumn("wanted", F.lit(True))
    if chosen.limit(FEW + 1).count() <= FEW:
        chosen = F.broadcast(chosen)
    marked = rows.join(chosen, "id", "left").select("id", "text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    numbered(marked).write.bucketBy(buckets, "shelf").option("path", new_run_dir(spark, "text-blocks")).saveAsTable(name)
    texts = spark.table(name)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from Block(pa.Table.from_batches([batch.slice(k, 1)]), None, buckets, least).ask_words().to_batches()

    def each(step, schema: str) -> DataFrame:
        def work(shelf: pa.Table, answers: pa.Table) -> pa.Table:
            out = []
            for k, block in enumerate(shelf.column("block").to_pylist()):
                own = answers.filter(pc.equal(answers.column("block"), block))
                out.append(step(Block(shelf.slice(k, 1), own, buckets, least)))
            return pa.concat_tables(out)

        answers = told.withColumn("shelf", F.shiftright("block", SHELF))
        return texts.groupBy("shelf").cogroup(answers.groupBy("shelf")).applyInArrow(work, schema)

    try:
        told = checkpointed(answered(texts.mapInArrow(ask_words, ASKED), 0, 2))
        told = told.union(checkpointed(answered(each(Block.ask_pairs, ASKED), 1, 2)))
        told = told.union(checkpointed(answered(each(Block.ask_classes, ASKED), 2, 6)))
        kind = docs.schema[id_col].dataType.simpleString()
        out = checkpointed(each(Block.scores, f"id {kind}, n_words bigint, target_loss double, background_loss double, score double"))
        return out.withColumnRenamed("id", id_col)
    finally:
        spark.sql(f"DROP TABLE {name}")
