"""Streaming upsert of the imported tag feed into the current-tag table.

Each micro-batch is normalised and merged with the current tags by user and
family (latest stamp wins, ties all kept). The table lies in hash buckets of the user id, and a batch
rewrites only the buckets of its users. Merging the same batch again changes nothing, so a restart
neither loses a batch nor counts one twice. Spark's checkpoint keeps the file
offsets, so files already applied are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.feed import CURRENT_COLUMNS, merge_current, normalise_feed
from tagloom.sources.tables import read_stream
from tagloom.sources.versions import merge_rows, read_rows

CURRENT_SCHEMA = "user_id string, tag_family string, tag_value string, updated_at timestamp"


def apply_feed_batch(batch: DataFrame, table: str) -> None:
    """Merge one batch of the feed into the current-tag table."""
    merge_rows(normalise_feed(batch).select(*CURRENT_COLUMNS), table, "user_id", merge_current)


def run_feed_upsert(spark: SparkSession, feed_dir: str, table: str, checkpoint: str, name: str = "user_tag_feed") -> None:
    """Apply every feed file not yet applied (``availableNow``) and stop.

    Each source folder of a table has a ``checkpoint`` of its own; all merge into the same table.
    """
    feed = read_stream(spark, feed_dir, name)
    query = (
        feed.writeStream.foreachBatch(lambda df, _: apply_feed_batch(df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return read_rows(spark, table, CURRENT_SCHEMA)
