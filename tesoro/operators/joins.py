"""Join helpers that keep the large side of a join from moving.

Lookup tables here (place lists, the regional mapping, the municipality
directory, request grids) are derived from fixed place lists, so their size
does not grow with the page or fact tables. They are broadcast only after a
row count confirms that; beyond the limit the join is left to the planner
(sort-merge, or a broadcast chosen by adaptive execution at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without a shuffle; a request grid of every listed
# place for ten years is about 120,000 rows of short strings.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def attach_pages(requests: DataFrame, pages: DataFrame, how: str = "left") -> DataFrame:
    """Requests joined to stored pages by address without shuffling the pages.

    The requests are broadcast and the page table is streamed past them. For a
    left join, requests that matched nothing are added back through an
    anti-join against the matched addresses; neither side has a page's body.
    """
    small = checked_broadcast(requests)
    matched = pages.join(small, "url", "inner")
    if how == "inner":
        return matched
    if how != "left":
        raise ValueError(f"unsupported join {how!r}")
    urls = matched.select("url").distinct()
    unmatched = requests.join(urls, "url", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
