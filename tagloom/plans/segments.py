"""RFM segmentation jobs and spending-level tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import orders as O
from tagloom.operators import rfm as R
from tagloom.operators import segments as S
from tagloom.plans.common import AS_OF, Tables
from tagloom.session import new_run_dir
from tagloom.sources import store
from tagloom.sources.tag_table import read_tag_table, write_tag_families


def _rfm(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    return R.rfm_metrics(O.valid_orders(Tables(spark, data_dir).shop_orders), as_of)


def rfm_kmeans_segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Four segments of buyers by scaled r, f, m; writes the per-segment averages as a report."""
    run = new_run_dir(spark, "rfm_segments")
    points = store.checkpointed(S.rfm_points(_rfm(spark, data_dir, as_of)))
    _, clustered = S.cluster_users(points)
    S.cluster_averages(clustered, by="cluster").write.mode("overwrite").parquet(f"{run}/segment_averages")
    return clustered.select("user_id", "cluster")


def rfm_elbow_curve(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Within-group sum of squared errors for k = 2..11, to choose the number of segments."""
    return S.elbow_curve(store.checkpointed(S.rfm_points(_rfm(spark, data_dir, as_of))))


def spending_tagging(spark: SparkSession, data_dir: str, as_of: str = AS_OF, tag_table: str | None = None) -> DataFrame:
    """Segment buyers by RFM and store their spending level.

    The level uses the average m within (user, segment), which is the user's
    own m, so the segmentation is kept alongside but does not change the tag.
    """
    run = new_run_dir(spark, "spending")
    tag_table = tag_table or f"{run}/tags"
    t = Tables(spark, data_dir)
    points = store.checkpointed(S.rfm_points(_rfm(spark, data_dir, as_of)))
    _, clustered = S.cluster_users(points)
    clustered = store.checkpointed(clustered)
    clustered.select("user_id", "cluster").write.mode("overwrite").parquet(f"{run}/segments")
    averages = S.cluster_averages(clustered, by="user")
    tags = S.spending_tags(averages, t.tag_dict, col="avg_m")
    write_tag_families(tags, tag_table, ["spending"])
    return read_tag_table(spark, tag_table, ["spending"])


def churned_high_spenders(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Win-back audience: high spenders whose loyalty tag is churned, with spend and last order date."""
    summary = O.user_order_summary(O.valid_orders(Tables(spark, data_dir).shop_orders), as_of)
    high, churned = S.spending_rule(F.col("m")) == S.HIGH, O.loyalty_rule() == O.CHURNED_RULE
    return summary.where(high & churned).select("user_id", "m", "last_order_date")
