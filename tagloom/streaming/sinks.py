"""Keyed upserts into partitioned tables, for streaming sinks (``foreachBatch``).

An upsert replaces the rows of the updated keys and keeps the rest. Only the
partitions the batch touches are read and rewritten (dynamic partition
overwrite); the merged rows are checkpointed first, so the partitions being
replaced are not also being read. Replaying a batch after a restart computes
the same merged rows, so the upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.sources import store


def upsert_partitioned(updates: DataFrame, path: str, keys: list[str], partition_col: str, schema: str) -> None:
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        _upsert(spark, updates, path, keys, partition_col, schema)
    finally:
        updates.unpersist()


def _upsert(spark, updates: DataFrame, path: str, keys: list[str], partition_col: str, schema: str) -> None:
    if store.path_exists(spark, path):
        # only the partitions the updates touch: the semi join lets dynamic partition pruning skip the rest
        touched = updates.select(partition_col).distinct()
        old = spark.read.schema(schema).parquet(path).join(touched, partition_col, "left_semi")
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*old.columns))
    else:
        merged = updates
    merged = store.checkpointed(merged)
    (
        store.dealt_by_size(merged, partition_col, keys[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
