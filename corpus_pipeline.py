"""Turns the stored documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes
what a stage returns as Parquet under the session's checkpoint folder and reads it
again for the next, so a lost executor costs one stage's work at most. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.jobs import ratings
from tesoro.llm.ordinal_quality import good_texts
from tesoro.llm.packing import default_tokenizer, pack, with_step_groups
from tesoro.llm.rule_cascade import passing
from tesoro.llm.simhash_neighbours import one_of_each_group
from tesoro.llm.suffix_dedup import without_repeats
from tesoro.session import new_run_dir


def classify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model takes for poor or toxic."""
    return good_texts(docs, ratings(spark, folder), good=2)


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies."""
    return one_of_each_group(docs, shingle=3, most_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts strings of 200 bytes or more that occur more than once out of the texts."""
    out = without_repeats(docs, length=200)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the texts into sequences of 4096 tokens at most."""
    return with_step_groups(pack(docs, default_tokenizer(), end_id=2))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents that pass."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
