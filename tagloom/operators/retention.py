"""Who to win back: carts left behind, and customers moving between value tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_timestamp
from tagloom.operators.orders import MONEY, as_date
from tagloom.operators.rfm import rfm_scores

ADD_TO_CART, REMOVE_FROM_CART, ORDER = 2, 3, 4
TIERS = ((3, "key_value"), (2, "key_retain"))  # smallest totals of the upper tiers


def abandoned_carts(actions: DataFrame) -> DataFrame:
    """``user_id, item_id, last_cart_time`` of the items put in a cart and neither removed nor ordered since.

    A removal or an order at the very time of the last add to cart clears the pair. Rows without a user
    or a real ``yyyy-MM-dd HH:mm:ss`` time do not count. Only the latest times of a pair are compared, so
    one aggregation does it and repeats or the order of rows do not matter.
    """
    kinds = [ADD_TO_CART, REMOVE_FROM_CART, ORDER]
    timed = actions.where(F.col("user_id").isNotNull() & F.col("action_type").isin(kinds)).select("user_id", "item_id", "action_type", strict_timestamp("time").alias("at"))
    added = F.col("action_type") == ADD_TO_CART
    pairs = timed.where("at is not null").groupBy("user_id", "item_id").agg(F.max(F.when(added, F.col("at"))).alias("last_cart_time"), F.max(F.when(~added, F.col("at"))).alias("cleared"))
    return pairs.where("last_cart_time > cleared or (last_cart_time is not null and cleared is null)").drop("cleared")


def _tier(total: Column) -> Column:
    tier = F.when(total.isNull(), "none")
    for least, name in TIERS:
        tier = tier.when(total >= least, name)
    return tier.otherwise("general_value")


def tiers_at(valid: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Every buyer's value tier on each of several dates, as ``tier_0, tier_1, ...``.

    On each date only orders up to it count. All dates come from one pass over the orders and one
    shuffle. A buyer without an order, or without a total, on a date has the tier ``none`` there.
    """
    figures = []
    for i, date in enumerate(dates):
        known = F.col("order_date") <= as_date(date)
        figures += [
            F.datediff(as_date(date), F.max(F.when(known, F.col("order_date")))).alias(f"r_{i}"),
            F.count_if(known).alias(f"f_{i}"),
            F.sum(F.when(known, F.col("final_total_amount").cast(MONEY))).cast(MONEY).alias(f"m_{i}"),
        ]
    users = valid.where(F.col("order_date") <= as_date(max(dates))).groupBy("user_id").agg(*figures)
    for i in range(len(dates)):
        scored = rfm_scores(users.withColumns({name: F.col(f"{name}_{i}") for name in "rfm"}))
        users = scored.withColumn(f"tier_{i}", _tier(F.col("total"))).drop("r", "f", "m", "r_score", "f_score", "m_score", "total")
    return users.select("user_id", *[f"tier_{i}" for i in range(len(dates))])
