"""Exactly-once ingest of the behaviour log into a fact table partitioned by event date.

Each micro-batch is validated (user present, exact ``yyyy-MM-dd HH:mm:ss``
time read as UTC, known action); invalid rows go to a quarantine folder named
by batch. Valid rows are de-duplicated within the batch and anti-joined with
the fact table's partitions of the same event dates, so copies that arrive
days apart are stored once, and replaying a batch after a restart appends
nothing new. No row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.validity import date_of_text, strict_timestamp
from tagloom.sources import store
from tagloom.sources.tables import read_stream

FACT_SCHEMA = (
    "user_id string, item_id string, event_time timestamp, action_type int, cate int, brand int, "
    "arrived_at timestamp, event_date date"
)
FACT_COLUMNS = ["user_id", "item_id", "event_time", "event_date", "action_type", "cate", "brand", "arrived_at"]
ROW_KEY = ["user_id", "item_id", "event_time", "action_type", "cate", "brand", "arrived_at"]


def with_validity(batch: DataFrame, action_dim: DataFrame) -> DataFrame:
    """``batch`` with a flag ``_valid``: the row has a user, a real time and a known action."""
    known = action_dim.select(F.col("action_id").alias("_action")).distinct()
    ok = F.col("user_id").isNotNull() & strict_timestamp("time").isNotNull() & F.col("_action").isNotNull()
    return batch.join(known, F.col("action_type") == F.col("_action"), "left").withColumn("_valid", ok).drop("_action")


def apply_ingest_batch(batch: DataFrame, batch_id: int, fact_path: str, quarantine_path: str, action_dim: DataFrame) -> None:
    """Quarantine the batch's invalid rows and append its new valid rows to the fact table.

    The batch is read once for each output, from its fixed file offsets, which is cheaper than caching
    every column. The days' rows are counted after the shuffle that drops copies, which the append
    shares, so they need no reading of their own. Existing facts are looked up
    only in the event-date partitions the batch touches: the semi join on the
    batch's dates lets dynamic partition pruning skip every other day.
    """
    spark = batch.sparkSession
    batch = with_validity(batch, action_dim)
    batch.where("NOT _valid").drop("_valid").write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    valid = (
        batch.where("_valid")
        .select(
            "user_id", "item_id", strict_timestamp("time").alias("event_time"), "action_type", "cate", "brand",
            "arrived_at", date_of_text("time").alias("event_date"),
        )
        .dropDuplicates(ROW_KEY)
    )
    new = valid
    if store.path_exists(spark, fact_path):
        existing = spark.read.schema(FACT_SCHEMA).parquet(fact_path).join(
            valid.select("event_date").distinct(), "event_date", "left_semi"
        )
        cond = [valid[c].eqNullSafe(existing[c]) for c in ROW_KEY]
        new = valid.join(existing, cond, "left_anti")
    store.dealt_by_size(new.select(*FACT_COLUMNS), "event_date", "user_id", valid).write.mode("append").partitionBy("event_date").parquet(fact_path)


def run_ingest(spark: SparkSession, stream: DataFrame, action_dim: DataFrame, fact_path: str,
               quarantine_path: str, checkpoint: str) -> None:
    """Process everything available (``availableNow``) and stop; rerun to continue."""
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: apply_ingest_batch(df, batch_id, fact_path, quarantine_path, action_dim)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_facts(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*FACT_COLUMNS)


def ingest_table(spark: SparkSession, data_dir: str, action_dim: DataFrame, out_dir: str, name: str = "user_actions") -> DataFrame:
    run_ingest(
        spark, read_stream(spark, data_dir, name), action_dim,
        f"{out_dir}/facts", f"{out_dir}/quarantine", f"{out_dir}/_checkpoint",
    )
    return read_facts(spark, f"{out_dir}/facts")
