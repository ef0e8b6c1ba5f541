"""Input audits: counts of raw rows by data problem, before any job uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import audit
from tagloom.plans.common import AS_OF, Tables


def order_input_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.order_input_audit(t.shop_orders, t.shop_users, as_of)


def action_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.action_input_audit(t.user_actions, t.shop_users, t.goods, t.action_dim)
