"""How many users groups of audiences reach together, estimated from one small summary for each audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A summary keeps up to 2**14 hashed users (128 KB); up to there it is exact, beyond it errs by about 0.8%.
LOG_ENTRIES = 14
SUMMARY_SCHEMA = "users binary, crowd_id int"


def audience_summaries(members: DataFrame) -> DataFrame:
    """A theta sketch of each audience's members."""
    return members.groupBy("crowd_id").agg(F.theta_sketch_agg("user_id", LOG_ENTRIES).alias("users")).select("users", F.col("crowd_id").cast("int"))


def group_reach(crowds: DataFrame, summaries: DataFrame) -> DataFrame:
    """For each group of audiences: their number, the users they reach together, and how many of those other groups reach too.

    Works on the summaries alone. What all other groups reach is joined from the groups before and after
    one in the list, so each group's summary is merged a few times at most and never with each other one.
    """
    listed = crowds.select("crowd_group", "crowd_id").distinct()
    merged = listed.join(summaries, "crowd_id", "left").groupBy("crowd_group").agg(F.count(F.lit(1)).alias("audiences"), F.theta_union_agg("users", LOG_ENTRIES).alias("users"))
    # One row for each group of the stored list.
    before = Window.orderBy("crowd_group").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("crowd_group")).rowsBetween(Window.unboundedPreceding, -1)
    merged = merged.select("*", F.theta_union_agg("users", LOG_ENTRIES).over(before).alias("before"), F.theta_union_agg("users", LOG_ENTRIES).over(after).alias("after"))
    others = F.coalesce(F.theta_union("before", "after", LOG_ENTRIES), "before", "after")
    shared = F.theta_sketch_estimate(F.theta_intersection("users", others))
    return merged.select("crowd_group", "audiences", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in (("reach", F.theta_sketch_estimate("users")), ("shared", shared))])
