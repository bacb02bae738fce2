"""Judges URLs by host and path rules, and those without a rule by two character language models.

URLs that the rules allow train one model, those they block the other. Both are
variable-order Markov models of characters: each order is smoothed with the one
below by Witten-Bell weights, down to equal chances. A URL is blocked if its
log-likelihood per character is higher under the second model by more than a
threshold, which is set on URLs that the models haven't seen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "\x02"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or where ``://`` is missing."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a domain above it and starts the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


class MarkovModel:
    """Character model of orders 0 to ``order``, smoothed by Witten-Bell weights."""

    def __init__(self, texts: list[str], order: int, alphabet: int = 256) -> None:
        self.order, self.alphabet = order, alphabet
        self.counts: dict[str, Counter] = defaultdict(Counter)
        for text in texts:
            text = START * order + text + START
            for i in range(order, len(text)):
                for k in range(order + 1):
                    self.counts[text[i - k: i]][text[i]] += 1
        self.counts = dict(self.counts)
        self.totals = {context: sum(c.values()) for context, c in self.counts.items()}

    def mean_log(self, text: str) -> float:
        """Log-likelihood per character."""
        text, total = START * self.order + text + START, 0.0
        for i in range(self.order, len(text)):
            chance = 1 / self.alphabet
            for k in range(self.order + 1):
                seen = self.counts.get(text[i - k: i])
                if seen is None:
                    break
                chance = (seen.get(text[i], 0) + len(seen) * chance) / (self.totals[text[i - k: i]] + len(seen))
            total += math.log(chance)
        return total / (len(text) - self.order)


def fit(accepted: list[str], rejected: list[str], order: int) -> tuple[MarkovModel, MarkovModel, float]:
    """Both models and the threshold that errs least, weighing both kinds alike, on every fifth URL, held back for it."""
    held = [[text for i, text in enumerate(texts) if i % 5 == 4] for texts in (accepted, rejected)]
    good, bad = (MarkovModel([text for i, text in enumerate(texts) if i % 5 != 4], order) for texts in (accepted, rejected))
    scores = sorted((bad.mean_log(text) - good.mean_log(text), kind) for kind, texts in enumerate(held) for text in texts)
    if not held[0] or not held[1]:
        return good, bad, math.inf if not rejected else 0.0
    # cost: the share of rejected URLs let through plus that of accepted ones blocked; without any signal it would
    # stray from 1 by about as much as is taken off here
    chance = 3 * math.sqrt(0.25 / len(held[0]) + 0.25 / len(held[1]))
    best, at, cost = 1.0 - chance, math.inf, 1.0
    for i in range(len(scores) - 1, -1, -1):
        cost += 1 / len(held[0]) if scores[i][1] == 0 else -1 / len(held[1])
        below = scores[i - 1][0] if i else scores[i][0] - 1
        if cost < best and below < scores[i][0]:
            best, at = cost, (below + scores[i][0]) / 2
    return good, bad, at


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", order: int = 4,
          most_training: int = 4000) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The models learn from
    up to ``most_training`` URLs of each verdict, picked by hash from all that a
    rule decides; ``score`` is null where a rule does. Without URLs of both
    kinds to learn from, or if the models don't tell held-back URLs apart, URLs without a rule are allowed. A null URL is judged like
    an empty one; repeated rows stay; other columns are dropped.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    rows = rows.withColumn("decided", verdict)
    # what the rules go by is left out, the ends of hosts and the starts of paths: it would only be learnt by heart
    depth = max((rule.count("/") for rule in rules), default=1) - 1
    rest = F.regexp_replace("path", rf"^(/[^/]*){{0,{depth}}}", "")
    address = F.concat(F.regexp_replace("host", r"\.[^.]*\.[^.]*$", ""), rest)
    known = {said: [r[0] for r in rows.filter(F.col("decided") == said).select(address.alias("a")).distinct()
                    .orderBy(F.xxhash64("a"), "a").limit(most_training).collect()] for said in ("allow", "block")}
    good, bad, threshold = fit(known["allow"], known["block"], order)
    enough = bool(known["allow"] and known["block"])

    @F.pandas_udf("double")
    def difference(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            scores = {text: bad.mean_log(text) - good.mean_log(text) for text in texts.dropna().unique()}
            yield texts.map(scores).astype(float)

    score = difference(F.when(F.col("decided").isNull(), address))
    learnt = F.when(F.col("score") > threshold, "block").otherwise("allow") if enough else F.lit("allow")
    return (rows.withColumn("score", score if enough else F.lit(None).cast("double"))
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("decided", learnt).alias("verdict"), "score"))
