"""Finds license statements in texts: set phrases, and blocks of words that contain a known statement.

The second is an exact set-similarity join between blocks of the texts and license statements.
A statement's words are ordered by how many texts have them, rarest first. A block that holds
enough of a statement's words must hold one of its first few (the prefix), must have enough
words itself (the length), and must have enough of them left from the first common word on, on
both sides (the position). What passes is counted exactly. Everything runs inside Spark's own functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.rule_cascade import let
from tesoro.session import checkpointed

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Statements by which works are commonly put under a license, and its label.
STATEMENTS = [
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache-2"),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org", "apache-2"),
    ("licensed under the GNU General Public License, version 3", "gpl-3"),
    ("licensed under the GNU General Public License, version 2", "gpl-2"),
    ("licensed under the GNU Lesser General Public License", "lgpl"),
    ("licensed under the GNU Affero General Public License", "agpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("licensed under a Creative Commons Attribution-NonCommercial License", "cc-by-nc"),
    ("licensed under a Creative Commons Attribution-ShareAlike License", "cc-by-sa"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
    ("All rights reserved", "all-rights-reserved"),
]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: str) -> list[str]:
    """A statement's words, as ``spaced`` finds them in texts."""
    return [word for word in re.split(BREAKS, text.translate(str.maketrans(UPPER, UPPER.lower()))) if word]


def spaced(text: Column) -> Column:
    """The words (A-Z lower-cased; letters, digits and all characters beyond ASCII), joined by one space."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), BREAKS, " "))


def words_of(line: Column) -> Column:
    return F.when(line != "", F.split(line, " ")).otherwise(F.array().cast("array<string>"))


def strings(values: list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def phrase_places(line: Column, words: Column, phrase: str) -> Column:
    """Numbers of the words at which the phrase starts; looked for only in texts that have it."""
    first, *rest = phrase.split(" ")

    def starts(word: Column, place: Column) -> Column:
        fits = word == first
        for k, other in enumerate(rest, 1):
            fits = fits & (F.get(words, place + k) == other)
        return F.when(fits, place)

    inside = F.concat(F.lit(" "), line, F.lit(" ")).contains(f" {phrase} ")
    return F.when(inside, F.filter(F.transform(words, starts), lambda p: p.isNotNull())).otherwise(F.array().cast("array<int>"))


def rarest_first(lines: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts that have them, over all texts."""
    known = lines.select(F.explode(F.array_intersect(strings(words), words_of(F.col("line")))).alias("word"))
    seen = {r.word: r.n for r in known.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(words, key=lambda word: (seen.get(word, 0), word))


def statement_index(spark: SparkSession, statements: list[tuple[list[str], str]], order: list[str], share: float) -> DataFrame:
    """A row for each word in a statement's prefix: what it belongs to, and its position there.

    ``within`` has the numbers of statements all of whose words the statement has.
    """
    rows = []
    for number, (words, label) in enumerate(statements):
        own = sorted(set(words), key=order.index)
        needed = math.ceil(share * len(own) - 1e-9)
        within = [k for k, (other, _) in enumerate(statements) if set(other) < set(own)]
        rows += [(word, number, label, own, needed, place, within) for place, word in enumerate(own[: len(own) - needed + 1])]
    return spark.createDataFrame(rows, "word string, statement int, label string, own array<string>, needed int, place int, within array<int>")


def matched_blocks(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """``row, block, statement, label, within, share``: all pairs of a block and a statement of which it has enough words.

    ``blocks`` has ``row``, ``block`` and ``known``: its different words that any statement has, rarest first.
    ``index`` has a few rows for each statement.
    """
    tokens = blocks.select("row", "block", "known", F.posexplode("known").alias("at", "word"))
    pairs = tokens.join(F.broadcast(index), "word").filter(
        (F.size("known") >= F.col("needed")) & (F.least(F.size("own") - F.col("place"), F.size("known") - F.col("at")) >= F.col("needed")))
    common = F.size(F.array_intersect("own", "known"))
    return pairs.filter(common >= F.col("needed")).select("row", "block", "statement", "label", "within", (common / F.size("own")).alias("share")).distinct()


def labels_of_rows(matched: DataFrame) -> DataFrame:
    """``row, more, share``: the labels of each row's blocks, and the greatest share of a statement in one.

    Of two statements in a block, one with all the other's words, only the longer counts.
    """
    each = matched.groupBy("row", "block").agg(F.collect_set(F.struct("statement", "label")).alias("found"), F.flatten(F.collect_set("within")).alias("within"), F.max("share").alias("share"))
    own = F.filter("found", lambda x: ~F.array_contains(F.col("within"), x["statement"]))
    return each.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(own["label"]))).alias("more"), F.max("share").alias("share"))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None,
                 statements: list[tuple[str, str]] | None = None, share: float = 0.9) -> DataFrame:
    """``id_col`` with the license phrases and labels of every text.

    ``phrases`` maps lower-case phrases to labels. ``statements`` are pairs of a text and its label; a text
    gets the label if some block of its words contains ``share`` of the statement's different words. Blocks are
    twice as long as the longest statement and overlap by half, so each place for a statement is in one.

    Returns ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (the first and
    last of these, in words from 0, else null), ``base_labels`` (by phrases), ``labels`` (by both; different ones,
    sorted and joined by commas) and ``score``: 1 with a phrase, else the greatest share of a statement that was
    found, 0 without one. Null and empty texts have no words; repeated rows are scanned each; other columns are dropped.
    """
    phrases = PHRASES if phrases is None else phrases
    known = [(plain_words(text), label) for text, label in (STATEMENTS if statements is None else statements)]
    known = [(words, label) for words, label in known if words]
    lines = docs.select(F.col(id_col).alias("id"), spaced(F.col(text_col)).alias("line"))
    order = rarest_first(lines, sorted({word for words, _ in known for word in words}))
    index = statement_index(docs.sparkSession, known, order, share)
    prefixes = sorted({r.word for r in index.select("word").distinct().collect()})
    half = max((len(words) for words, _ in known), default=1)

    def blocks_of(words: Column) -> Column:
        """Blocks that have a word of some prefix, as their statement words, rarest first."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - half - 1, F.lit(0)), F.lit(half))
        each = F.transform(starts, lambda at: F.struct(at.alias("block"), F.array_intersect(strings(order), F.slice(words, at + 1, 2 * half)).alias("known")))
        return F.when(F.arrays_overlap(words, strings(prefixes)), F.filter(each, lambda b: F.arrays_overlap(b["known"], strings(prefixes))))

    def scanned(line: Column, words: Column) -> Column:
        places = [phrase_places(line, words, phrase) for phrase in phrases]
        labels = [F.when(F.size(p) > 0, F.lit(label)) for p, label in zip(places, phrases.values())]
        return F.struct(F.size(words).cast("bigint").alias("n_words"), F.concat(F.array().cast("array<int>"), *places).alias("places"),
                        F.array_compact(F.array(F.lit(None).cast("string"), *labels)).alias("base"), blocks_of(words).alias("blocks"))

    texts = checkpointed(lines.select("id", F.monotonically_increasing_id().alias("row"), let(words_of(F.col("line")), lambda words: scanned(F.col("line"), words)).alias("x"))
                         .select("id", "row", "x.*"))
    found = labels_of_rows(matched_blocks(texts.select("row", F.inline("blocks")), index))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return texts.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"), F.array_max("places").cast("bigint").alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
