"""Consecutive row numbers for tables of any size, without sorting the table in one task.

The rows are sorted into ranges, one for each task. A range's first number follows from how many
rows the ranges before it hold, so only the counts of the ranges meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.sources.store import stored

_RANGE_BITS = 33  # monotonically_increasing_id keeps the task's number above these bits


def number_rows(df: DataFrame, order: Sequence[str], within: Sequence[str] = (), position: str = "position", total: str | None = None) -> DataFrame:
    """``df`` with each row's place, from 1, in ascending order of the ``order`` columns.

    Places are counted within each group of equal ``within`` columns, if there are any; a null is a
    value like any other and comes first. ``total`` names a column for the number of rows of the
    group. Rows equal in all these columns get places next to each other, in no certain order.
    """
    keys = [*within, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    placed = stored(ranged, "numbered").withColumn("_range", F.shiftright("_row", _RANGE_BITS))
    group = Window.partitionBy(*within)
    parts = placed.groupBy(*within, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(within)],
        F.col("_range").alias("_part"),
        (F.sum("_rows").over(group.orderBy("_range")) - F.col("_rows") - F.col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(group).alias("_total"),
    )
    if not within:
        parts = F.broadcast(parts)  # one row for each range
    same = F.col("_range") == F.col("_part")
    for i, c in enumerate(within):
        same &= placed[c].eqNullSafe(F.col(f"_{i}"))
    found = placed.join(parts, same).withColumn(position, F.col("_row") + F.col("_shift"))
    if total:
        found = found.withColumn(total, F.col("_total"))
    return found.select(*[c for c in df.columns if c not in (position, total)], position, *([total] if total else []))


def number_pages(df: DataFrame, order: str, size: int) -> DataFrame:
    """``position`` and ``page``, from 0 and with ``size`` rows each, of every row, followed by its own columns."""
    if size <= 0:
        raise ValueError("size must be > 0")
    page = F.floor((F.col("position") - 1) / size).cast("long")
    return number_rows(df, [order]).select("position", page.alias("page"), *[c for c in df.columns if c not in ("position", "page")])
