"""The operators of this package applied to the stored tables ``documents``, ``pages``, ``embeddings`` and ``labels``.

Each job is a function of ``(spark, folder)`` and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.cross_entropy import scored
from tesoro.llm.license_scan import license_scan
from tesoro.llm.merge_dropout import decoded, encoded
from tesoro.llm.ordinal_quality import graded
from tesoro.llm.packing import default_tokenizer, pack, with_step_groups
from tesoro.llm.piecewise_hash import compare_neighbours
from tesoro.llm.rule_cascade import judged
from tesoro.llm.simhash_neighbours import near_duplicate_groups
from tesoro.llm.substring_dedup import remove_repeated_passages
from tesoro.llm.suffix_dedup import remove_repeats
from tesoro.llm.url_models import judge
from tesoro.llm.whitening import whiten

#: Rules on host and path; the longest that fits a URL decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in passages of 13 words that an earlier document has, and a digest of the rest."""
    out = remove_repeated_passages(table(spark, folder, "documents"), window=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes stand in strings of 200 bytes that occur again anywhere, and a digest of the rest."""
    out = remove_repeats(table(spark, folder, "documents"), length=200)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash over 3-word shingles and the group of documents linked by 2 different bits or fewer."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle=3, most_bits=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens at most: where each piece lies, and a checksum of its ids."""
    return with_step_groups(pack(table(spark, folder, "documents"), default_tokenizer(), end_id=2, with_ids=False))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits, and the verdict by it or by the character models."""
    return judge(table(spark, folder, "pages"), URL_RULES)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what the quality rules measure, and whether they keep it."""
    out = judged(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return out.select("doc_id", "measures.*", "base_failed", "kept")


def piecewise_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its piecewise fingerprint, and how alike that is to those of the next document and of a half-overwritten text."""
    return compare_neighbours(table(spark, folder, "documents"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``labels`` as grades: 0 toxic, 1 poor, 2 good; null where a label that decides is missing."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2))
    return table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the expected grade (0 toxic, 1 poor, 2 good), the chance of a good one, and whether that is over one half."""
    out = graded(table(spark, folder, "documents"), ratings(spark, folder))
    return out.select("doc_id", "expected_grade", "at_least", F.col("at_least")[1].alias("good"), (F.col("at_least")[1] > 0.5).alias("kept"))


def merge_dropout_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in SentencePiece ids with a tenth of the merges left out, and a digest of what the ids decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = decoded(encoded(table(spark, folder, "documents"), model, rate=0.1, seed=1), model, text_col="decoded")
    return out.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much better a model of documents rated good predicts its words than one of all documents."""
    good = ratings(spark, folder).filter("grade = 2")
    return scored(table(spark, folder, "documents"), good)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, its first four whitened coordinates, fitted on the distinct vectors."""
    return whiten(table(spark, folder, "embeddings"), components=4)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses it names by set phrases or by a statement close to a known one."""
    return license_scan(table(spark, folder, "documents"))
