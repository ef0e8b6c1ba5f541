"""Hourly action counts per item from the behaviour log as a stream.

Event time is the log's time read as UTC; windows are one hour, aligned to
the hour. A 1-day watermark bounds the state: rows whose event time is more
than a day behind the latest event time seen in earlier batches may be
dropped. The sink is updated per batch (update mode), keyed by (window,
item, action), with only the touched days rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_timestamp
from tagloom.sources.tables import read_stream
from tagloom.streaming.sinks import upsert_partitioned

COUNT_SCHEMA = "window_start timestamp, item_id string, action_type int, n bigint, window_date date"
KEYS = ["window_start", "item_id", "action_type"]


def hourly_counts(stream: DataFrame, action_dim: DataFrame, lateness: str = "1 day") -> DataFrame:
    known = stream.join(action_dim.select(F.col("action_id").alias("action_type")), "action_type", "left_semi")
    valid = known.where(F.col("user_id").isNotNull()).withColumn("event_time", strict_timestamp("time")).where(F.col("event_time").isNotNull())
    return (
        valid.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "item_id", "action_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"), "item_id", "action_type", "n",
            F.to_date(F.date_format(F.col("w.start"), "yyyy-MM-dd")).alias("window_date"),
        )
    )


def run_hourly_counts(spark: SparkSession, stream: DataFrame, action_dim: DataFrame, sink: str, checkpoint: str) -> None:
    counts = hourly_counts(stream, action_dim)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: upsert_partitioned(df, sink, KEYS, "window_date", COUNT_SCHEMA))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(sink).select(*KEYS, "n")


def count_table(spark: SparkSession, data_dir: str, action_dim: DataFrame, out_dir: str, name: str = "user_actions") -> DataFrame:
    run_hourly_counts(spark, read_stream(spark, data_dir, name), action_dim, f"{out_dir}/counts", f"{out_dir}/_checkpoint")
    return read_counts(spark, f"{out_dir}/counts")
