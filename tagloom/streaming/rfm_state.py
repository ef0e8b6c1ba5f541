"""Live RFM state per buyer as orders stream in.

Orders with a bad finish date are ignored; copies (same ``order_sk``) are
dropped by a streaming de-duplication whose state remembers every order key,
so a copy arriving in a later batch is not counted again. Per-user state
(last order date, order count, exact amount sum) is kept by a streaming
aggregation and upserted into a table by user after every batch; ``r`` is
derived from the last order date when the table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_date
from tagloom.sources.tables import read_stream
from tagloom.streaming.sinks import upsert_partitioned

STATE_SCHEMA = "user_id string, last_order_date date, f bigint, m decimal(18,2), bucket int"
BUCKETS = 64  # partitions of the state table; a batch rewrites only the buckets it touches


def rfm_updates(orders: DataFrame) -> DataFrame:
    valid = orders.withColumn("order_date", strict_date("finish_time")).where(F.col("order_date").isNotNull())
    return (
        valid.dropDuplicates(["order_sk"])
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("f"),
            F.sum(F.col("final_total_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("m"),
        )
        .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int"))
    )


def run_rfm_refresh(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> None:
    query = (
        rfm_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: upsert_partitioned(df, table, ["user_id"], "bucket", STATE_SCHEMA))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_rfm(spark: SparkSession, table: str, as_of: str) -> DataFrame:
    a = F.lit(dt.date.fromisoformat(as_of))
    state = spark.read.schema(STATE_SCHEMA).parquet(table)
    return state.select("user_id", F.datediff(a, "last_order_date").alias("r"), "f", "m")


def rfm_table(spark: SparkSession, data_dir: str, out_dir: str, as_of: str, name: str = "shop_orders") -> DataFrame:
    run_rfm_refresh(spark, read_stream(spark, data_dir, name), f"{out_dir}/rfm_state", f"{out_dir}/_checkpoint")
    return read_rfm(spark, f"{out_dir}/rfm_state", as_of)
