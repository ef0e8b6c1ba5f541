"""Order behaviour: valid orders, order portrait, day-part counts, loyalty and day-part tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_date
from tagloom.operators.tagging import tag_by_rule

# Day parts as (name, dictionary rule code, first hour, last hour), inclusive.
# Hour 0 belongs to no day part.
DAYPARTS = (
    ("forenoon", 1, 8, 11),
    ("afternoon", 2, 12, 17),
    ("night", 3, 18, 23),
    ("early_morning", 4, 1, 7),
)
UNDETERMINED_RULE = 0

# Loyalty rule codes of the dictionary.
CHURNED_RULE, REPEAT_RULE = 1, 2


def as_date(value: str | dt.date):
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def parse_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``order_date``, the strictly parsed ``finish_time`` (NULL when bad)."""
    return orders.withColumn("order_date", strict_date("finish_time"))


def valid_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with a real ``yyyy-MM-dd`` finish date, as ``order_date``.

    Repeats are whole-row copies; de-duplicating on every column keeps the
    aggregation hash-based with a map-side partial step.
    """
    return parse_orders(orders).where(F.col("order_date").isNotNull()).dropDuplicates()


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose finish time cannot be parsed; kept aside for inspection."""
    return parse_orders(orders).where(F.col("order_date").isNull()).drop("order_date")


MONEY = "decimal(18,2)"


def user_order_summary(valid: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every per-buyer order figure in one aggregation, so jobs needing several share one shuffle.

    Columns: first and last order dates, days from each to ``as_of``, the
    largest amount, the order count, RFM's ``r`` (= last_order_diff),
    ``f`` (= order count) and ``m`` (exact sum of non-NULL amounts), and the
    orders per day part (``orders_with_hour`` counts orders with an hour 0-23).
    """
    a = as_date(as_of)
    return (
        valid.groupBy("user_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("final_total_amount").alias("max_amount"),
            F.count(F.lit(1)).alias("total_order_count"),
            F.sum(F.col("final_total_amount").cast(MONEY)).cast(MONEY).alias("m"),
            F.count_if(F.col("finish_time_hour").between(0, 23)).alias("orders_with_hour"),
            *[
                F.count_if(F.col("finish_time_hour").between(lo, hi)).alias(name)
                for name, _, lo, hi in DAYPARTS
            ],
        )
        .withColumns(
            {
                "first_order_diff": F.datediff(a, "first_order_date"),
                "last_order_diff": F.datediff(a, "last_order_date"),
            }
        )
        .withColumns({"r": F.col("last_order_diff"), "f": F.col("total_order_count")})
    )


PORTRAIT_COLUMNS = [
    "user_id", "first_order_date", "last_order_date", "first_order_diff",
    "last_order_diff", "max_amount", "total_order_count",
]


def order_portrait(valid: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per buyer: first and last order dates, days from each to ``as_of``, largest amount, order count."""
    return user_order_summary(valid, as_of).select(*PORTRAIT_COLUMNS)


def daypart_counts_of(summary: DataFrame) -> DataFrame:
    """Day-part counts of buyers with at least one order with an hour 0-23, from the summary."""
    return summary.where(F.col("orders_with_hour") > 0).select("user_id", *[p[0] for p in DAYPARTS])


def daypart_counts(valid: DataFrame, hour_col: str = "finish_time_hour", parts=DAYPARTS) -> DataFrame:
    """Orders per buyer in each day part, over orders with an hour 0-23; one aggregation pass."""
    hour = F.col(hour_col)
    return (
        valid.where(hour.between(0, 23))
        .groupBy("user_id")
        .agg(*[F.count_if(hour.between(lo, hi)).alias(name) for name, _, lo, hi in parts])
    )


def loyalty_rule(churn_days: int = 20) -> F.Column:
    """Churned when all orders fall on one date or the last is ``churn_days`` or more before as_of; else repeat."""
    churned = (F.col("first_order_date") == F.col("last_order_date")) | (F.col("last_order_diff") >= churn_days)
    return F.when(churned, F.lit(CHURNED_RULE)).otherwise(F.lit(REPEAT_RULE))


def daypart_rule_columns(min_count: int = 2, parts=DAYPARTS) -> list[F.Column]:
    """One rule code per day part: its own code with ``min_count`` or more orders, undetermined with fewer, NULL with none."""
    return [
        F.when(F.col(name) >= min_count, F.lit(code)).when(F.col(name) > 0, F.lit(UNDETERMINED_RULE))
        for name, code, _, _ in parts
    ]


def daypart_rules(counts: DataFrame, min_count: int = 2, parts=DAYPARTS) -> DataFrame:
    """One ``(user_id, tag_rule)`` per day part with orders.

    ``min_count`` or more gives the day part's own code; fewer (but some)
    gives the undetermined code; none gives no row.
    """
    entries = F.array(
        *[F.struct(F.lit(code).alias("code"), F.col(name).alias("n")) for name, code, _, _ in parts]
    )
    return (
        counts.select("user_id", F.explode(entries).alias("e"))
        .where(F.col("e.n") > 0)
        .select(
            "user_id",
            F.when(F.col("e.n") >= min_count, F.col("e.code"))
            .otherwise(F.lit(UNDETERMINED_RULE))
            .alias("tag_rule"),
        )
        .distinct()
    )


def daypart_tags(counts: DataFrame, tag_dict: DataFrame, family: str = "order_daypart", min_count: int = 2) -> DataFrame:
    return tag_by_rule(daypart_rules(counts, min_count), tag_dict, family).distinct()


def loyalty_tags(portrait: DataFrame, tag_dict: DataFrame, churn_days: int = 20) -> DataFrame:
    """Loyalty tags from per-buyer first/last order dates (see :func:`loyalty_rule`)."""
    return tag_by_rule(portrait.withColumn("tag_rule", loyalty_rule(churn_days)), tag_dict, "loyalty")
