"""Whitening, periodic runs and license statements against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tesoro.llm.license_scan import STATEMENTS, license_scan, plain_words
from tesoro.llm.periodic_runs import periodic_runs
from tesoro.llm.whitening import whiten

VECTORS = "embedding array<float>, vec_id bigint, x int, key string"


def vectors(spark, rows):
    return spark.createDataFrame([(v, i, 7, "k") for i, v in rows], VECTORS)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_a_direct_computation(spark, weigh_copies):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=5) * [3, 2, 1, 0.5, 0.2]]) for i in range(40)]
    rows += [(100 + i, rows[0][1]) for i in range(25)]  # one vector in over a third of all rows
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [1.0, math.nan, 0.0, 0.0, 0.0]), (203, [math.inf] * 5)]
    got = {(r.vec_id, r.component): r for r in whiten(vectors(spark, rows + odd), weigh_copies=weigh_copies).collect()}
    assert len(got) == 4 * len(rows)

    x = {i: np.array([math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows}
    fit = np.array(list(x.values()) if weigh_copies else sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for (i, component), r in got.items():
        k = -component
        expected = (x[i] - sums / n) @ directions[:, k] / math.sqrt(variances[k])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert r.explained == pytest.approx(variances[k] / variances.sum())
        assert (r.n, r.deviation) == (n, int(((n * x[i] - sums) ** 2).sum()))
        assert r.identity_error < 1e-9


def test_whitening_of_degenerate_tables(spark):
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, [(1, None)])).count() == 0
    assert whiten(vectors(spark, [(1, [])])).count() == 0
    alone = whiten(vectors(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0])])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    short = whiten(vectors(spark, [(1, [1.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])])).collect()
    assert {r.n for r in short} == {3} and len(short) == 6
    huge = whiten(vectors(spark, [(1, [1e30]), (2, [-1e30])])).collect()
    assert [r.deviation for r in huge] == [None, None]


def runs_by_hand(words: list[str], least_length: int, least_copies: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least_length, least_copies * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least_length,least_copies", [(6, 4), (2, 2)])
def test_periodic_runs_equal_a_direct_search(spark, least_length, least_copies):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab"[: rng.randint(1, 2)] + "c" * rng.randint(0, 1)) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += ["a " * 3000, " a  b\ta b\na b a\x0bb ", "", None, "x y z " * 500 + "end", "a\xa0b a\xa0b", "a b " * 9, "a b " * 9]
    word = ["a"]
    for _ in range(9):  # no stretch of this sequence stands three times in a row
        word += ["b" if w == "a" else "a" for w in word]
    texts.append(" ".join(word))
    docs = spark.createDataFrame([(text, i, "s", 1) for i, text in enumerate(texts)], "text string, doc_id bigint, id string, runs int")
    got = {r.doc_id: r for r in periodic_runs(docs, least_length=least_length, least_copies=least_copies).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = runs_by_hand(words, least_length, least_copies) if len(words) < 2500 else [(0, 3000, 1)]
        assert [tuple(r) for r in got[i].runs] == expected, text
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i].n_words == len(words)


def labels_by_hand(text: str | None, statements, share: float) -> set[str]:
    words = plain_words(text or "")
    half = max(len(plain_words(s)) for s, _ in statements)
    labels = set()
    for start in range(0, max(len(words) - half - 1, 0) + 1, half):
        block = set(words[start: start + 2 * half])
        hits = [(set(plain_words(s)), label) for s, label in statements]
        hits = [(own, label) for own, label in hits if len(own & block) >= share * len(own) - 1e-9]
        labels |= {label for own, label in hits if not any(own < other for other, _ in hits)}
    return labels


def test_license_labels_equal_a_direct_comparison_of_all_blocks(spark):
    """The texts are made up of license statements, cut and shuffled, between filler words."""
    rng = random.Random(11)
    known = [s for s, _ in STATEMENTS]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            words = rng.choice(known).split(" ")
            if rng.random() < 0.5:
                words.pop(rng.randrange(len(words)))
            if rng.random() < 0.3:
                rng.shuffle(words)
            parts += words + [rng.choice(["filler", "the", "License"]) for _ in range(rng.randint(0, 90))]
        texts.append(" ".join(parts))
    texts += ["", None, "\n", "Licensed under CC BY-NC 4.0", "All rights reserved." * 2]
    docs = spark.createDataFrame([(t, i, 1, "x") for i, t in enumerate(texts)], "text string, doc_id bigint, row int, line string")
    for r in license_scan(docs, phrases={}, share=0.9).collect():
        assert set(filter(None, r.labels.split(","))) == labels_by_hand(texts[r.doc_id], STATEMENTS, 0.9), texts[r.doc_id]
        assert r.n_base == 0 and r.first_word is None and (r.score > 0) == bool(r.labels)


def test_license_phrases(spark):
    rows = [(1, "It is under the MIT-License; cc by nc CC-BY_NC"), (2, "under the mit licenses"), (3, None), (3, None), (4, "Apache License,\nVersion 2.0 É" + " w" * 5000 + " cc by nc")]
    got = sorted(tuple(r) for r in license_scan(spark.createDataFrame(rows, "doc_id bigint, text string"), statements=[]).collect())
    assert got == [
        (1, 12, 3, 2, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), (2, 4, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0), (3, 0, 0, None, None, "", "", 0.0), (4, 5009, 2, 0, 5006, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0)]
    assert license_scan(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
