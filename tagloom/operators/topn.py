"""Top-N rows per group that stays balanced when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Keep the first ``n`` rows of every group under ``order`` (which must be a total order).

    With ``salt_col``, rows are first ranked within (group, hash(salt) mod
    buckets), so a hot group is spread over up to ``salt_buckets`` tasks; only
    each bucket's first ``n`` rows reach the final per-group ranking. The
    result is the same as ranking the whole group at once.
    """
    group_cols = list(group_cols)
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        local = Window.partitionBy(*group_cols, salt).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= n)
