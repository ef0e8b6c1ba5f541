"""Users outside an audience who resemble its members most.

A term speaks for an audience if it is commoner among the members than among all users; a user's score
adds up the logarithms of these ratios over the user's terms. Users with the same terms are alike in
every way that counts here, so they are scored together, once for each audience.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.audiences import build_members
from tagloom.operators.topn import top_n_per_group
from tagloom.sources.store import stored

SCORES_PER_TASK = 500_000


def lookalikes(terms: DataFrame, definitions: DataFrame, size: int = 100) -> DataFrame:
    """For each audience with members, the ``size`` users with the highest scores who are not members.

    ``terms`` are (user_id, term) rows and ``definitions`` those of :func:`parse_definitions`. Returns
    ``crowd_id, position, user_id, score``; ties go to the smaller user id. The audiences are the
    questions put to every set of terms, so the work grows with sets times audiences, and only the best
    sets of each audience are looked up among the users.
    """
    if size <= 0:
        raise ValueError("size must be > 0")
    users = stored(terms.groupBy("user_id").agg(F.array_sort(F.collect_set("term")).alias("held")), "term_sets")
    kinds = users.groupBy("held").agg(F.count(F.lit(1)).alias("users"))
    kinds = stored(kinds.withColumn("set_id", F.monotonically_increasing_id()), "term_set_counts")
    each = kinds.select("set_id", "users", F.explode("held").alias("term"))
    inside = build_members(each.select(F.col("set_id").alias("user_id"), "term"), definitions).withColumnRenamed("user_id", "set_id")
    inside = stored(inside.join(kinds, "set_id"), "member_term_sets")

    everyone = F.log(kinds.agg(F.sum("users") + 2).scalar())
    audiences = inside.groupBy("crowd_id").agg(F.log(F.sum("users") + 2).alias("members"))
    among_all = each.groupBy("term").agg(F.log(F.sum("users") + 1).alias("n"))
    among_members = inside.select("crowd_id", "users", F.explode("held").alias("term")).groupBy("crowd_id", "term").agg(F.log(F.sum("users") + 1).alias("s"))
    lift = F.coalesce("s", F.lit(0.0)) - F.col("members") - F.col("n") + everyone
    lifts = among_all.crossJoin(audiences).join(among_members, ["crowd_id", "term"], "left").select("crowd_id", "term", lift.alias("lift"))
    lifts = stored(lifts, "term_lifts")

    # A task scores some sets for all audiences, so its sums are bounded however many sets there are.
    tasks = 1 + kinds.count() * inside.select("crowd_id").distinct().count() // SCORES_PER_TASK
    member_of = inside.groupBy("set_id").agg(F.collect_list("crowd_id").alias("member_of"))
    scored = (
        kinds.join(member_of, "set_id", "left")
        .select("set_id", "held", F.coalesce("member_of", F.array().cast("array<int>")).alias("member_of"))
        .repartition(tasks, "set_id")
        .select("set_id", "member_of", F.explode("held").alias("term"))
        .join(lifts, "term")
        .where(~F.array_contains("member_of", F.col("crowd_id")))
        .groupBy("crowd_id", "set_id")
        .agg(F.round(F.sum("lift"), 6).alias("score"))
    )
    # A set that has ``size`` better ones before it has as many better users before it.
    place = F.rank().over(Window.partitionBy("crowd_id").orderBy(F.col("score").desc()))
    best = scored.withColumn("place", place).where(F.col("place") <= size).drop("place")
    order = [F.col("score").desc(), F.col("user_id").asc()]
    found = top_n_per_group(best.join(kinds.select("set_id", "held"), "set_id").join(users, "held"), ["crowd_id"], order, size, "position", salt_col="user_id")
    return found.select("crowd_id", F.col("position").cast("long").alias("position"), "user_id", "score")
