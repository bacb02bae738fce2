"""Corpus operators against plain Python, on texts made up for the tests.

The rows hold nulls, empty and long texts, ties, repeated rows, and columns whose
names operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tesoro.llm import merge_dropout, piecewise_hash, suffix_dedup, url_models
from tesoro.llm.arrays import mixed
from tesoro.llm.cross_entropy import kind_of, scored
from tesoro.llm.ordinal_quality import good_texts, graded
from tesoro.llm.packing import WordEncoder, default_tokenizer, pack, with_step_groups
from tesoro.llm.rule_cascade import judged, passing
from tesoro.llm.simhash_neighbours import close_pairs, near_duplicate_groups, one_of_each_group
from tesoro.llm.substring_dedup import remove_repeated_passages
from tesoro.llm.suffix_dedup import remove_repeats, repeat_groups, without_repeats

SCHEMA = "doc_id long, text string, row string, kept string, measures string, doc string"


def texts() -> list[tuple]:
    draw = random.Random(5)
    words = ["the", "and", "of", "to", "in", *("".join(draw.choices("abcdeéß", k=draw.randint(2, 8))) for _ in range(400))]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared, long = prose(70), prose(9000)
    out = [prose(draw.randint(1, 200)) for _ in range(40)]
    out += [f"{prose(30)}\n{shared} {prose(40)}" for _ in range(6)]
    out += [out[0], out[1], out[1] + " more", long, long[:30000] + " cut", "x " * 400, "", " \t\n", "one", "A b C d", "a B c D", None, None, "é" * 300, "é" * 301]
    return [(i, text, "r", "k", "m", "d") for i, text in enumerate(out)] + [(3, out[3], "r", "k", "m", "d"), (None, shared, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_go(docs, empty):
    rows = [(r[0], (r[1] or "").encode().split()) for r in texts()]
    first: dict = {}
    for name, words in rows:
        for k in range(len(words) - 12 if name is not None else 0):
            key = tuple(words[k: k + 13])
            first[key] = min(first.get(key, name), name)
    expected = []
    for name, words in rows:
        gone = set()
        for k in range(len(words) - 12 if name is not None else 0):
            if first[tuple(words[k: k + 13])] < name:
                gone.update(range(k, k + 13))
        expected.append((name, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert sorted(map(str, map(tuple, remove_repeated_passages(docs).collect()))) == sorted(map(str, expected))
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_strings_go(docs, empty):
    bodies = [(r[0], (r[1] or "").encode()) for r in texts()]
    seen = Counter(b[k: k + 200] for _, b in bodies for k in range(len(b) - 199))
    expected = []
    for name, body in bodies:
        gone = bytearray(len(body))
        for k in range(len(body) - 199):
            if seen[body[k: k + 200]] > 1:
                gone[k: k + 200] = b"\1" * 200
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        expected.append((name, len(body), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(body, gone) if not g)).hexdigest()))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert without_repeats(docs).columns == docs.columns and without_repeats(docs).count() == len(bodies)
    assert remove_repeats(empty).count() == 0


def test_strings_around_a_passage_of_many_texts_go(spark, monkeypatch):
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, half = prose(700), prose(150)
    rows = [(i, prose(300) + (half if i % 9 == 0 else "") + passage + prose(300)) for i in range(60)]
    seen = Counter(text[k: k + 200] for _, text in rows for k in range(len(text) - 199))
    expected = {i: len({k + j for k in range(len(text) - 199) if seen[text[k: k + 200]] > 1 for j in range(200)}) for i, text in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(suffix_dedup, "CROWD", 50)
    search = suffix_dedup._repeats

    def search_few(table, *rest):
        assert max(Counter(key for keys in table.column("keys").to_pylist() for key in keys).values()) <= 50
        return search(table, *rest)

    monkeypatch.setattr(suffix_dedup, "_repeats", search_few)
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == expected


def test_repeat_groups_have_equal_strings_and_all_that_is_repeated(docs):
    bodies = defaultdict(set)
    for r in texts():
        bodies[r[0]].add((r[1] or "").encode())
    groups = defaultdict(list)
    for r in repeat_groups(docs).collect():
        groups[r.group].append({body[r.start: r.start + r.length] for body in bodies[r.doc_id]})
    assert groups and all(len(set.intersection(*found)) == 1 and len(next(iter(found[0]))) >= 200 for found in groups.values())


def test_near_duplicates_match_all_pairs(docs, empty):
    found = near_duplicate_groups(docs).collect()
    ids, prints = [r.doc_id for r in found], np.array([int(r.fingerprint, 16) for r in found], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    least = [float("inf") if i is None else i for i in ids]
    for _ in ids:
        least = [min(least[j] for j in np.flatnonzero(row)) for row in near]
    least = [None if i == float("inf") else i for i in least]
    assert [r.component_id for r in found] == least
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter(set(least))
    assert near_duplicate_groups(empty).count() == 0


def test_vantage_point_search_finds_every_pair():
    draw = np.random.default_rng(3)
    points = np.unique(draw.integers(0, 2**63, 300, dtype=np.uint64)[draw.integers(0, 300, 3000)] ^ (np.uint64(1) << draw.integers(0, 64, 3000, dtype=np.uint64)))
    found = {pair for a, b in close_pairs(points, points, 2) for pair in zip(a.tolist(), b.tolist())}
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert found == set(zip(points[i].tolist(), points[j].tolist()))


def test_packing_holds_each_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    known = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in texts()}
    copies = Counter(r[0] for r in texts())
    pieces = pack(docs, default_tokenizer(), end_id=2).collect()
    sequences, tokens = defaultdict(list), Counter()
    for p in pieces:
        assert p.ids == known[p.doc_id][p.start: p.start + p.length] and p.doc_tokens == len(known[p.doc_id])
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens[p.doc_id] += p.length
    assert tokens == {name: len(ids) * copies[name] for name, ids in known.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert sum(sum(n for _, n in parts) not in (512, 1024, 2048, 4096) for parts in sequences.values()) <= 3
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4")) for p in pieces)
    assert pack(empty, default_tokenizer(), end_id=2).count() == 0


def test_packing_keeps_special_names_and_even_steps(spark):
    from tokenizers import Tokenizer

    rows = [(i, "so<|endoftext|>it goes " + "on " * (i * 37 % 900)) for i in range(300)]
    pieces = with_step_groups(pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), default_tokenizer(), end_id=2), step_tokens=8192)
    first = pieces.where("doc_id = 0 and start = 0").first()
    assert first.ids[: first.length] == [*Tokenizer.from_file(default_tokenizer()).encode(rows[0][1], add_special_tokens=False).ids, 2][: first.length]
    steps = defaultdict(set)
    for p in pieces.collect():
        steps[p.tier, p.step_group].add(p.sequence_id)
    short = Counter(tier for (tier, _), own in steps.items() if len(own) * tier != 8192)
    assert len(steps) > 8 and all(n == 1 for n in short.values())


def test_words_are_encoded_once_whatever_their_signs_and_capitals():
    """Made-up words with letters that compose, change their length in lower case, or stand beside signs."""
    from tokenizers import Tokenizer

    encoder, tokenizer = WordEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    encoder.encode(pa.array(["Lantern lantern, LANTERN. lantern!? lantern;"]))
    assert sorted(encoder.ids) == ["!?", ",", ".", ";", "lantern"]
    words = ["don't", "IT'S.", "x'sad", "o'clock'", "Élan,", "e\u0301lan.", "E\u0301", "H\u0331a", "h\u0331a.", "a=\u0338b", "İstanbul", "İ.", "क़.", "ΟΔΟΣ.", "K\u212a",
             "\u1112\u1161\u11ab.", "한글", "नमस्ते,", "слово—слово", "a\u00a0b", "\u3000a", "ab12cd3.4", "²x", "ǅ", "ß!", "ﬁn", "a_b", "<b>Bold</b>", "A<|endoftext|>B.",
             "<|ENDOFTEXT|>", "🙂ok🙂", "a\u200db", "\x02", "A\x00b", "É.B", "ABC.é", "'", "''s", ""]
    texts = [*words, " ".join(words), "\n".join(reversed(words)), " \t"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts)).to_pylist()]
    assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_grades_without_ratings_or_good_ones(spark, docs):
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert {tuple(r.at_least) for r in graded(docs, none).collect()} == {(0.5, 0.5)}
    assert good_texts(docs, none, good=2).count() == docs.count()
    poor = docs.select("doc_id").distinct().limit(5).selectExpr("doc_id", "1 as grade")
    assert all(len(r.at_least) == 2 for r in graded(docs, poor).collect())


def test_only_covered_languages_need_frequent_words(spark):
    """Made-up sentences in Russian letters and in an English without frequent words."""
    text = " ".join(f"слово{chr(1072 + i % 32)}{chr(1072 + i // 32)}" for i in range(80))
    plain = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    rows = spark.createDataFrame([(1, text, "ru"), (2, text, None), (3, plain, "en"), (4, plain + " of the", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in judged(rows).collect()} == {1: True, 2: True, 3: False, 4: True}
    assert sorted(r.doc_id for r in passing(rows).collect()) == [1, 2, 4]
    assert passing(rows.drop("lang")).count() == 4


def test_urls_are_not_judged_by_what_the_rules_go_by(spark):
    rules = {"com/": "allow", "bad.com/en/": "block"}
    rows = [(i, f"http://h{i * 7919 % 1000}.x.com/de/{i}") for i in range(400)] + [(1000 + i, f"http://h{i * 7907 % 1000}.bad.com/en/{i}") for i in range(400)]
    rows += [(2000 + i, f"http://h{i}.x.org/{'en' if i % 2 else 'de'}/{i}") for i in range(100)]
    found = url_models.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id >= 2000")
    assert {r.verdict for r in found.collect()} == {"allow"}


def test_merge_dropout_decodes_to_the_same_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    from sentencepiece import SentencePieceProcessor

    plain = {(r.doc_id, tuple(r.ids or ())) for r in merge_dropout.encoded(docs, path, rate=0).collect()}
    model = SentencePieceProcessor(model_file=path)
    assert plain == {(r[0], tuple(model.encode(r[1] or ""))) for r in texts()}
    varied = merge_dropout.encoded(docs, path, rate=0.2, seed=7)
    assert Counter((r.doc_id, r.text) for r in merge_dropout.decoded(varied, path).collect()) == Counter(r[:2] for r in texts())
    assert {(r.doc_id, tuple(r.ids or ())) for r in varied.collect()} != plain


def test_merge_dropout_draws_every_occurrence_anew():
    pieces = merge_dropout.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = merge_dropout.DropoutEncoder(pieces, 0.1)
    words = [" international", " überß国", " " + "nation" * 12]
    keys = np.arange(3000)
    ids, sizes = encoder.encode([words[k % 3][1:] for k in keys], keys)
    found = [tuple(x.tolist()) for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [tuple(pieces.split(words[k % 3], 0.1, int(drawn))[0]) for k, drawn in enumerate(mixed(keys.astype(np.uint64)))]
    assert len(set(found[::3])) > 4
    draws = mixed(np.arange(20_000, dtype=np.uint64))
    merges = len(pieces.split(words[0], 0, 0)[1])
    varied = len(encoder.varied(np.full(len(draws), encoder.units.number[words[0]]), draws)) / len(draws)
    assert abs(varied - (1 - 0.9**merges)) < 0.02


def test_rule_measures(docs, empty):
    for r in judged(docs.select("doc_id", "text")).collect():
        text, words = r.text or "", [w.decode() for w in (r.text or "").encode().split()]
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if seen[tuple(words[k: k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert tuple(r.measures) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.base_failed and r.kept)
    assert passing(docs).columns == docs.columns and passing(empty).count() == 0


def test_piecewise_fingerprints_follow_the_share_of_common_text(docs, empty):
    draw = random.Random(1)
    a, b = ("".join(draw.choices("abcdefgh ", k=5000)) for _ in range(2))
    near = [piecewise_hash.likeness(*(piecewise_hash.fingerprint(x.encode()) for x in (a, a[:cut] + b[cut:]))) for cut in (5000, 4000, 2500, 0)]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3] == 0
    found = piecewise_hash.compare_neighbours(docs)
    assert found.count() == docs.count() and piecewise_hash.compare_neighbours(empty).count() == 0
    rows = sorted(((r[0], r[1] or "") for r in texts() if r[0] is not None and r[0] != 3), reverse=True)
    expected = {a[0]: hashlib.sha256(piecewise_hash.half_overwritten(a[1], b[1]).encode()).hexdigest() for a, b in zip(rows, rows[1:]) if a[0] > 4}
    assert expected.items() <= {r.doc_id: r.edited_sha256 for r in found.collect()}.items()


@pytest.fixture(scope="module")
def rated(spark):
    """Good texts, shouted ones, and some with an insult; grade 2, 1 and 0."""
    draw = random.Random(2)
    words = ["".join(draw.choices("aeinorst", k=5)) for _ in range(40)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=80)
        grade = (2, 2, 1, 0)[i % 4]
        if grade == 1:
            text = [w.upper() + "!!" for w in text]
        if grade == 0:
            text[draw.randrange(80)] = "clown"
        rows.append((i, " ".join(text), grade))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int")


def test_grades_hold_on_texts_not_trained_on(rated, docs, empty):
    found = graded(rated, rated.filter("doc_id < 300")).filter("doc_id >= 300").collect()
    assert sum(round(r.expected_grade) == r.grade for r in found) > 0.9 * len(found)
    assert good_texts(docs, rated, good=2).columns == docs.columns
    assert graded(docs, empty.selectExpr("doc_id", "1 as grade")).count() == docs.count() and graded(empty, rated).count() == 0


def test_cross_entropy_prefers_texts_like_the_wanted(rated, docs, empty):
    found = scored(rated, rated.filter("grade = 2 and doc_id < 300")).join(rated, "doc_id").filter("doc_id >= 300").collect()
    assert min(r.score for r in found if r.grade == 2) > max(r.score for r in found if r.grade == 1)
    assert scored(docs, rated).count() == docs.count() and scored(empty, rated).count() == 0
    assert [r.score for r in scored(docs.filter(docs.text.isin("", " \t\n")), rated).collect()] == [None, None]


def test_cross_entropy_counts_every_wanted_text_and_every_word_that_recurs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(1500)] + ["B2", "LOUD", "a-b-c"]
    rows = [(i, " ".join([*draw.choices(words, k=60), f"once{'x' * (i % 90)}", *(["RARE"] if i == 5 else [])])) for i in range(400)] + [(400, ""), (401, None)]
    good = {i for i in range(400) if i % 3 == 0}
    split = {i: (text or "").split() for i, text in rows}
    n = Counter(w for own in split.values() for w in own)
    named = {i: [w if n[w] >= 3 else kind_of(w.encode()) for w in own] for i, own in split.items()}
    vocabulary = {w for own in named.values() for w in own if isinstance(w, str)}
    assert len(vocabulary) > 1000

    def model(ids):
        pairs = Counter(pair for i in ids for pair in zip([0, *named[i]], named[i]))
        single, after, followers = Counter(), Counter(), Counter(a for a, _ in pairs)
        for (a, b), k in pairs.items():
            single[b] += k
            after[a] += k
        size, total = len(vocabulary) + 5, sum(single.values())

        def loss(a, b):
            base = (max(single[b] - 0.75, 0) + 0.75 * len(single) / size) / total
            return -np.log(max(pairs[a, b] - 0.75, 0) / max(after[a], 1) + (0.75 * followers[a] / after[a] if after[a] else 1) * base)

        return loss

    target, background = model(good), model(named)
    found = scored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), spark.createDataFrame([(i,) for i in good], "doc_id long")).collect()
    assert len(found) == len(rows)
    for r in found:
        own = named[r.doc_id]
        expected = [np.mean([loss(*pair) for pair in zip([0, *own], own)]) if own else None for loss in (target, background)]
        assert r.n_words == len(own) and ([r.target_loss, r.background_loss] == pytest.approx(expected) if own else r.score is None)


def test_urls_are_judged_by_the_longest_rule_and_then_by_the_models(spark):
    rules = {"com/": "allow", "bad.com/x/": "block"}
    rows = [(i, f"http://good{i}.com/{'abc' * (i % 3 + 1)}/{i}") for i in range(60)] + [(100 + i, f"http://w{i}.bad.com/x/zzqq{i}zz") for i in range(60)]
    rows += [(200, "http://BAD.com/x/1?q"), (201, "http://bad.com"), (202, None), (203, "nothing"), (204, "http://other.org/x/zzqq9zz"), (205, "http://good.org/abcabc/7")]
    found = {r.page_id: r for r in url_models.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (found[200].host, found[200].path, found[200].rule, found[200].verdict) == ("bad.com", "/x/1", "bad.com/x/", "block")
    assert found[201].rule is None and (found[202].host, found[202].path) == (found[203].host, found[203].path) == ("", "")
    assert (found[204].verdict, found[205].verdict) == ("block", "allow")
