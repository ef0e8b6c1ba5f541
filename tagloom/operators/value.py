"""What audiences are worth: their members' recent orders and revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.orders import MONEY


def audience_value(members: DataFrame, valid_orders: DataFrame, crowds: DataFrame, as_of: str, days: int) -> DataFrame:
    """``crowd_id, size, buyers, orders, revenue`` of every stored audience.

    ``members`` must be distinct. Orders count that are dated in the ``days`` up to ``as_of``. They are summed
    up for each user before the members meet them, so a user in several audiences counts fully in each. An
    audience without members or orders has zeros.
    """
    last = dt.date.fromisoformat(as_of)
    recent = (F.col("order_date") > F.lit(last - dt.timedelta(days=days))) & (F.col("order_date") <= F.lit(last))
    amount = F.coalesce(F.sum(F.col("final_total_amount").cast(MONEY)), F.lit(0)).cast(MONEY)
    spent = valid_orders.where(recent).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), amount.alias("revenue"))
    totals = members.join(spent, "user_id", "left").groupBy("crowd_id").agg(
        F.count(F.lit(1)).alias("size"), F.count("orders").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    figures = [F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in ("size", "buyers", "orders")]
    found = crowds.select("crowd_id").distinct().join(totals, "crowd_id", "left")
    return found.select("crowd_id", *figures, F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
