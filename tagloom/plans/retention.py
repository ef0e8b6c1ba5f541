"""Retention jobs: abandoned carts, moves between value tiers, and what audiences are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.audiences import build_members, parse_definitions
from tagloom.operators.feed import feed_terms
from tagloom.operators.orders import valid_orders
from tagloom.operators.retention import abandoned_carts, tiers_at
from tagloom.operators.value import audience_value
from tagloom.plans.common import AS_OF, Tables


def abandoned_cart_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users to remind of an item that they left in the cart, with the time they last put it there."""
    return abandoned_carts(Tables(spark, data_dir).user_actions)


def rfm_tier_migration(spark: SparkSession, data_dir: str, from_date: str = "2020-04-30", to_date: str = AS_OF) -> DataFrame:
    """How many customers moved from each value tier to each other between two dates."""
    tiers = tiers_at(valid_orders(Tables(spark, data_dir).shop_orders), [from_date, to_date])
    return tiers.groupBy(F.col("tier_0").alias("from_tier"), F.col("tier_1").alias("to_tier")).agg(F.count(F.lit(1)).alias("users"))


def audience_value_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Members, recent buyers, their orders and revenue of every stored audience."""
    tables = Tables(spark, data_dir)
    members = build_members(feed_terms(tables.user_tag_feed), parse_definitions(tables.crowds))
    return audience_value(members, valid_orders(tables.shop_orders), tables.crowds, as_of, days)
