"""Keyed tables that a stream keeps up to date, batch by batch.

Rows are dealt into buckets by a hash of their key. A batch rewrites only the buckets it has rows for, into
``batch=<id>/bucket=<n>``, so what it writes follows its own size and not the table's. The table is the newest
version of every bucket. A batch that is run again after a failure reads the versions before it and
overwrites its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesoro.session import checkpointed
from tesoro.sources import fs

BUCKETS = 64


def _versions(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """The newest complete batch of each bucket, of those before a batch if one is given."""
    batches = sorted(int(name[6:]) for name in fs.list_dirs(spark, root) if name.startswith("batch=") and name[6:].isdigit())
    newest = {}
    for batch in batches:
        if (before is None or batch < before) and fs.exists(spark, f"{root}/batch={batch}/_SUCCESS"):
            newest |= {int(name[7:]): batch for name in fs.list_dirs(spark, f"{root}/batch={batch}") if name.startswith("bucket=")}
    return newest


def read_table(spark: SparkSession, root: str, schema: T.StructType, versions: dict[int, int] | None = None) -> DataFrame:
    """The table's rows, or those of some versions of its buckets."""
    versions = _versions(spark, root) if versions is None else versions
    if not versions:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
    paths = [f"{root}/batch={batch}/bucket={bucket}" for bucket, batch in sorted(versions.items())]
    return spark.read.schema(stored).option("basePath", root).parquet(*paths).select(*schema.fieldNames())


class KeyedTable:
    """Upserts batches into the table at ``root``; a folder that no other job writes to.

    A batch's rows replace all those with the same key, or ``combine`` makes one row for each key of both. Versions that this
    object wrote are removed once two newer ones of their bucket exist: the last may have to be read again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str],
                 combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        self.spark, self.root, self.schema, self.key, self.combine = spark, root, schema, key, combine
        self.written: dict[int, list[int]] = {}

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as the batches before this one left it; None if there were none."""
        versions = _versions(self.spark, self.root, before=batch_id)
        return read_table(self.spark, self.root, self.schema, versions) if versions else None

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(BUCKETS)).cast("int")
        updates = checkpointed(updates.select(*self.schema.fieldNames()))
        touched = [r[0] for r in updates.select(bucket.alias("bucket")).distinct().collect()]
        versions = _versions(self.spark, self.root, before=batch_id)
        before = read_table(self.spark, self.root, self.schema, {k: versions[k] for k in touched if k in versions})
        if self.combine:
            rows = self.combine(before.unionByName(updates))
        else:
            same = F.lit(True)
            for name in self.key:
                same = same & before[name].eqNullSafe(updates[name])
            rows = before.join(updates, same, "left_anti").unionByName(updates)
        rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/batch={batch_id}")
        for k in touched:
            own = self.written.setdefault(k, [])
            if batch_id not in own:
                own.append(batch_id)
            while len(own) > 2:
                fs.delete(self.spark, f"{self.root}/batch={own.pop(0)}/bucket={k}")
