"""Quality rules as a short-circuit cascade of column expressions.

Every rule rejects some texts and costs some time. Both are measured on a sample,
and the rules are then tried in the order of what they reject for their cost, so
that most bad texts meet few rules. The order changes the time a text takes,
never the verdict. Everything runs inside Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.session import checkpointed

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The languages of the frequent words below, as texts name them.
LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with", "in", "is",
              "le", "la", "les", "de", "des", "et", "un", "une", "en", "que",
              "der", "die", "das", "und", "ein", "von", "zu", "den", "nicht", "mit",
              "el", "los", "y", "las", "por", "con", "para", "una", "su", "del")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(F.translate(text, SPACE, " " * len(SPACE)), " "), lambda w: w != "")


def symbols_in(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(words: Column) -> Column:
    """Words in windows of 3 words that occur twice or more among ``words``, which is used several times.

    Each window is a 64-bit number: its hash, with its place in the low bits, as
    many as the number of windows takes. Sorted, equal windows are neighbours.
    """
    windows = F.size(words) - 2
    places = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ceil(F.log2(windows)).cast("int")) - 1

    def marked(low: Column) -> Column:
        tagged = F.transform(F.slice(words, 1, windows), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseOR(low) - low + i)
        equal = lambda a, b: F.coalesce(a.bitwiseOR(low) == b.bitwiseOR(low), F.lit(False))
        twice = lambda s: F.transform(s, lambda v, i: F.when(equal(v, F.get(s, i + 1)) | equal(v, F.get(s, i - 1)), v.bitwiseAND(low)))
        return let(F.sort_array(tagged), lambda s: F.sort_array(F.filter(twice(s), lambda p: p.isNotNull())))

    start = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(-3).cast("bigint").alias("last"))
    step = lambda sum_, p: F.struct((sum_["covered"] + F.least(F.lit(3), p - sum_["last"])).alias("covered"), p.alias("last"))
    covered = F.aggregate(let(places, marked), start, step, lambda sum_: sum_["covered"])
    return F.when(windows > 1, covered).otherwise(F.lit(0).cast("bigint"))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``measures``, a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("measures", let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("bigint").alias("word_chars"),
        symbols_in(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    )))


def base_rule() -> Column:
    """Too short (under 50 words), or over half the words in repeated 3-word windows."""
    m = F.col("measures")
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def default_rules(text_col: str = "text", lang_col: str = "lang") -> dict[str, Column]:
    """Rules by name; each is true for a text to reject. Only texts in one of ``LANGUAGES`` need frequent words."""
    m, text = F.col("measures"), F.coalesce(F.col(text_col), F.lit(""))
    stop_words = F.array(*(F.lit(w) for w in STOP_WORDS))
    return {
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 2 * m["n_dup_lines"] > F.size(F.split(text, "\n")),
        "capitals": 10 * F.regexp_count(text, F.lit(r"\p{Lu}")) > 3 * m["word_chars"],
        "stop_words": F.coalesce(F.col(lang_col).isin(*LANGUAGES), F.lit(False)) & (F.size(F.array_intersect(F.split(F.lower(text), r"[^\p{L}]+"), stop_words)) < 2),
    }


def cascade_order(docs: DataFrame, rules: dict[str, Column], text_col: str = "text", sample_rows: int = 500) -> list[str]:
    """Names of the rules by what they reject for their cost, most first, from up to ``sample_rows`` rows.

    A rule's cost is the time it adds to reading the sample; its selectivity the share that it rejects.
    """
    sample = checkpointed(measured(docs.limit(sample_rows), text_col))

    def timed(rule: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.when(rule, 1.0).otherwise(0.0))).first()[0] or 0.0
        return time.perf_counter() - began, share

    timed(F.lit(False))
    idle = timed(F.lit(False))[0]
    worth = {}
    for name, rule in rules.items():
        seconds, share = timed(rule)
        worth[name] = share / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def judged(docs: DataFrame, text_col: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    ``kept`` is false where the base rule or any of ``rules`` rejects the text. A
    null or empty text has no words and fails the base rule; one without ``lang`` needs no frequent words; repeated rows get the
    same verdict; all columns of ``docs`` stay, and those with the three names
    above are replaced.
    """
    if rules is None:
        docs = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
        rules = default_rules(text_col)
    docs = docs.drop("measures", "base_failed", "kept")
    verdict = F.when(F.col("base_failed"), False)
    for name in cascade_order(docs, rules, text_col):
        verdict = verdict.when(rules[name], False)
    return measured(docs, text_col).withColumn("base_failed", base_rule()).withColumn("kept", verdict.otherwise(True))


def passing(docs: DataFrame, text_col: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """The rows of ``docs`` that all rules keep, with its columns. ``rules`` refer to the text as ``text``.

    Rows are dropped by a generator: a filter would be pushed below the measures and compute them anew.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    whole = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), lang.cast("string").alias("lang"))
    return judged(whole, "text", rules).select(F.inline(F.when(F.col("kept"), F.array("doc"))))
