"""Warehouse tables of the session catalog: reads, SQL, whole-table replacement and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_warehouse_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """A catalog table, optionally column-pruned and limited (for previews)."""
    df = spark.table(name)
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit is not None else df


def read_sql(spark: SparkSession, sql: str) -> DataFrame:
    """A query over catalog tables and temporary views."""
    return spark.sql(sql)


def overwrite_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a catalog table with ``df`` (created when absent)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-or-replace by key: every update row, plus the target rows whose key no update has.

    Update keys must be unique; a repeated key fails the job that evaluates the
    result (checked in the same pass). Write the result as a new snapshot, never
    over the files ``target`` was read from.
    """
    keys = list(keys)
    first = keys[0]
    key_type = updates.schema[first].dataType
    once = F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1
    checked = updates.withColumn(
        first, F.when(once, F.col(first)).otherwise(F.raise_error(F.lit("repeated key in upsert updates")).cast(key_type))
    )
    kept = target.join(updates.select(*keys), [target[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
    return kept.unionByName(checked.select(*target.columns))
