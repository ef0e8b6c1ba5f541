"""Each user's favourite items, kept up to date as actions stream in.

The stream drops copies of actions it has seen, however late they arrive. The table of favourites has a
row for every user with the worth of each item on the day of the last action on it. Worth fades by a
fixed rate a day, so a new action fades what was there, an old one that arrives late is faded itself, and
batches in any order lead to the same worth. Each batch is stored first and then merged into the rows near its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_timestamp
from tagloom.operators.weights import DECAY_RATE
from tagloom.session import new_run_dir
from tagloom.sources.versions import merge_rows, read_rows

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TABLE = (
    "user_id string, batch bigint, items array<struct<item_id: string, day: int, worth: double>>, "
    "favourites array<struct<position: bigint, item_id: string, preference: double>>"
)


def faded(worth: F.Column, day: F.Column, today: F.Column) -> F.Column:
    """What ``worth`` of one day is still worth on a later one."""
    return worth * F.exp(-DECAY_RATE * (today - day))


def valued_actions(actions: DataFrame, action_dim: DataFrame) -> DataFrame:
    """``user_id, item_id, day, worth`` of every valid action, and two hashes of its whole row."""
    weights = action_dim.select(F.col("action_id").alias("action_type"), F.col("action_weight").alias("worth"))
    timed = actions.withColumn("at", strict_timestamp("time")).where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    day = F.floor(F.unix_micros("at") / 86_400_000_000).cast("int")
    hashed = timed.withColumns({"action": F.xxhash64(*actions.columns), "check": F.hash(*actions.columns)})
    return hashed.join(weights, "action_type").select("user_id", "item_id", day.alias("day"), "worth", "action", "check")


def interests(worths: DataFrame, size: int, batch: int) -> DataFrame:
    """Rows of the table of favourites from ``user_id, item_id, day, worth`` rows.

    Repeated actions of a day are added up before users are brought together, once for both their items and their rows.
    """
    days = worths.groupBy("user_id", "item_id", "day").agg(F.sum("worth").alias("worth"))
    items = days.repartition("user_id").groupBy("user_id", "item_id").agg(
        F.max("day").alias("last"), F.array_sort(F.collect_list(F.struct("day", "worth"))).alias("days")
    )
    worth = F.aggregate("days", F.lit(0.0), lambda total, d: total + faded(d["worth"], d["day"], F.col("last")))
    users = items.select("user_id", F.struct("item_id", F.col("last").alias("day"), worth.alias("worth")).alias("item")).groupBy("user_id").agg(
        F.max("item.day").alias("latest"), F.collect_list("item").alias("items")
    )
    # Sorted by preference, highest first, then by the later day, then by the smaller item. A dislike that has faded to nothing stays -0.0.
    ranked = F.array_sort(F.transform("items", lambda i: F.struct(
        (F.round(F.abs(faded(i["worth"], i["day"], F.col("latest"))), 6) * -F.signum(i["worth"])).alias("less"),
        (-i["day"]).alias("age"), i["item_id"].alias("item_id"),
    )))
    favourites = F.transform(F.slice(ranked, 1, size), lambda r, i: F.struct(
        (i + 1).cast("bigint").alias("position"), r["item_id"].alias("item_id"), (-r["less"]).alias("preference")
    ))
    return users.select("user_id", F.lit(batch).cast("bigint").alias("batch"), "items", favourites.alias("favourites"))


def add_batch(spark: SparkSession, actions: DataFrame, batch: int, table: str, size: int) -> None:
    """Merge a batch of new actions into the table of favourites; one that was merged before a restart is skipped.

    The batch is stored and read back by ``spark``, as the stream's own session plans without adaptive execution.
    """
    if not read_rows(spark, table, TABLE).where(F.col("batch") >= batch).isEmpty():
        return
    path = new_run_dir(spark, "interest_batch")
    actions.select("user_id", F.array(F.struct("item_id", "day", "worth")).alias("items")).write.parquet(path)
    new = spark.read.schema(TABLE).parquet(path)  # without favourites yet
    merge_rows(new, table, "user_id", lambda stored, rows: interests(
        stored.unionByName(rows).select("user_id", F.inline("items")), size, batch
    ))


def run_item_interest(stream: DataFrame, action_dim: DataFrame, table: str, checkpoint: str, size: int) -> None:
    """Take in everything available and stop; a later call goes on from there."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # the actions seen lie on disk, not in memory
    try:
        query = (
            valued_actions(stream, action_dim).dropDuplicates(["action", "check"])
            .writeStream.foreachBatch(lambda actions, batch: add_batch(spark, actions, batch, table, size))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def read_favourites(spark: SparkSession, table: str) -> DataFrame:
    return read_rows(spark, table, TABLE).select("user_id", F.inline("favourites"))
