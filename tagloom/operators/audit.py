"""Input audits: row counts by data problem, computed in one pass over the raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_date, strict_timestamp


def checks_to_rows(row: DataFrame, names: list[str]) -> DataFrame:
    """One-row aggregate with a column per check → ``(check_name, row_count)`` rows."""
    entries = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("row_count")) for n in names])
    return row.select(F.explode(entries).alias("e")).select("e.check_name", "e.row_count")


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0))


def known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


ORDER_CHECKS = [
    "total_rows", "repeated_rows", "bad_finish_time", "null_amount", "negative_amount",
    "bad_hour", "after_as_of", "unknown_user",
]


def order_input_audit(orders: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Raw order rows by problem; every row counts, repeats included, except in ``repeated_rows``.

    Equal rows are first grouped with their copy count; each check then adds copy counts.
    """
    grouped = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = grouped.join(known_keys(users, "user_id", "_known"), F.col("user_id") == F.col("__known_key"), "left")
    d = strict_date("finish_time")
    a = F.lit(dt.date.fromisoformat(as_of))
    hour = F.col("finish_time_hour")
    row = joined.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"),
        _weighted(d.isNull()).alias("bad_finish_time"),
        _weighted(F.col("final_total_amount").isNull()).alias("null_amount"),
        _weighted(F.col("final_total_amount") < 0).alias("negative_amount"),
        _weighted(hour.isNull() | ~hour.between(0, 23)).alias("bad_hour"),
        _weighted(d > a).alias("after_as_of"),
        _weighted(F.col("_known").isNull()).alias("unknown_user"),
    )
    return checks_to_rows(row, ORDER_CHECKS)


ACTION_CHECKS = [
    "total_rows", "repeated_rows", "null_user", "bad_time", "bad_action", "unknown_user",
    "unknown_item", "cate_mismatch", "late_rows",
]

ACTION_COLUMNS = ["user_id", "item_id", "time", "action_type", "cate", "brand", "arrived_at"]


def action_input_audit(actions: DataFrame, users: DataFrame, goods: DataFrame, action_dim: DataFrame,
                       late_after_seconds: int = 3600) -> DataFrame:
    """Raw behaviour rows by problem: repeats, bad fields, unknown users or items, category
    mismatches (the item is in goods, but no goods row of it has the row's category) and
    late arrivals (valid time more than an hour before arrival)."""
    grouped = actions.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    goods_items = goods.select(F.col("item_id").alias("_g_item")).distinct()
    goods_pairs = goods.select(F.col("item_id").alias("_p_item"), F.col("cate").alias("_p_cate")).distinct().withColumn("_pair", F.lit(True))
    ids = known_keys(action_dim, "action_id", "_known_action")
    joined = (
        grouped.join(known_keys(users, "user_id", "_known_user"), F.col("user_id") == F.col("__known_user_key"), "left")
        .join(goods_items, F.col("item_id") == F.col("_g_item"), "left")
        .join(goods_pairs, (F.col("item_id") == F.col("_p_item")) & (F.col("cate") == F.col("_p_cate")), "left")
        .join(ids, F.col("action_type") == F.col("__known_action_key"), "left")
    )
    ts = strict_timestamp("time")
    late = ts.isNotNull() & (
        F.unix_micros(F.col("arrived_at")) - F.unix_micros(ts) > F.lit(late_after_seconds * 1_000_000)
    )
    row = joined.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"),
        _weighted(F.col("user_id").isNull()).alias("null_user"),
        _weighted(ts.isNull()).alias("bad_time"),
        _weighted(F.col("_known_action").isNull()).alias("bad_action"),
        _weighted(F.col("user_id").isNotNull() & F.col("_known_user").isNull()).alias("unknown_user"),
        _weighted(F.col("_g_item").isNull()).alias("unknown_item"),
        _weighted(F.col("_g_item").isNotNull() & F.col("_pair").isNull()).alias("cate_mismatch"),
        _weighted(late).alias("late_rows"),
    )
    return checks_to_rows(row, ACTION_CHECKS)
