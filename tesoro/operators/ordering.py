"""Numbering rows within groups without gathering a group into one task.

``row_number() over (partition by g order by o)`` sends every row of a group
to one task. Extract records are numbered per place, and one place (the
capital) can hold a large share of all records, so numbering is done in two
levels instead:

1. The order is split into a coarse part (for example scope and code, or the
   fetch a record came from) and a fine part (the row within it). Rows are
   counted per (group, coarse key) with a map-side partial aggregate.
2. A running sum over those counts, one row per coarse key, gives every
   coarse bucket the number of rows of its group that sort before it. This
   window sees one row per bucket, not one per record.
3. Each row's number is that offset plus its ``row_number`` inside its
   (group, coarse key) bucket, a window over a much smaller partition.

The fine order must be total within a bucket (include a unique key), so any
rerun of a task gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_within(df: DataFrame, keys: list[str], coarse: list[str], fine: list, out: str = "ordinal",
                  coarse_order: list | None = None) -> DataFrame:
    """Adds ``out``: the 0-based position of each row in its ``keys`` group, ordered by coarse then fine.

    ``coarse`` names the bucket columns; ``coarse_order`` optionally gives their
    sort expressions (default ascending, nulls first).
    """
    bucket = keys + coarse
    counts = df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n"))
    order = coarse_order or [F.col(c).asc_nulls_first() for c in coarse]
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = None
    for c in bucket:
        term = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = term if cond is None else cond & term
    joined = df.alias("_l").join(offsets.alias("_r"), cond, "inner").select("_l.*", F.col("_r._before"))
    inner = Window.partitionBy(*bucket).orderBy(*_cols(fine))
    return joined.withColumn(out, (F.col("_before") + F.row_number().over(inner) - 1).cast("int")).drop("_before")
