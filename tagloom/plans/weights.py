"""Behaviour-weighting jobs over pre-aggregated counts and over the raw behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import weights as W
from tagloom.plans.common import AS_OF, Tables
from tagloom.session import new_run_dir

WEIGHT_SCHEMA = (
    "user_id string, item_id string, action_id int, n bigint, tf double, idf double, tag_weight double"
)


def _rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.action_count_rollup(W.valid_actions(t.user_actions, t.action_dim))


def action_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's actions per item and action type, with the last date of each."""
    return _rollup(spark, data_dir)


def action_count_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, item) action-count maps built from the raw log."""
    return W.action_count_map(_rollup(spark, data_dir))


def weight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.tag_weights(W.usable_counts(t.action_tag_counts, t.action_dim), t.action_dim)


def behaviour_weighting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weigh user interest per item and action from the count maps and store the weights.

    Rows with a NULL map or a non-integer count are set aside; the stored
    weights are read back to derive and store item preferences.
    """
    out_dir = out_dir or new_run_dir(spark, "behaviour_weights")
    t = Tables(spark, data_dir)
    W.rejected_counts(t.action_tag_counts).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    weight_rows(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/tag_weights")
    stored = spark.read.schema(WEIGHT_SCHEMA).parquet(f"{out_dir}/tag_weights")
    W.item_preference(stored).write.mode("overwrite").parquet(f"{out_dir}/item_preference")
    return stored


def action_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense action TF-IDF per (user, item), zero for actions the pair never had."""
    t = Tables(spark, data_dir)
    return W.action_tfidf_matrix(W.usable_counts(t.action_tag_counts, t.action_dim), t.action_dim)


def user_item_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's preference for each item: the largest behaviour weight over its actions."""
    return W.item_preference(weight_rows(spark, data_dir))


def user_top_items(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Each user's top-n items by behaviour preference."""
    return W.top_items(W.item_preference(weight_rows(spark, data_dir)), n)


def decayed_item_preference(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Time-decayed item preference per user straight from the raw behaviour log."""
    t = Tables(spark, data_dir)
    return W.item_preference(W.decayed_weights(_rollup(spark, data_dir), t.action_dim, as_of), "weight")
