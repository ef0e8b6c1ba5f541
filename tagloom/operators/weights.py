"""Behaviour weights: how much each user cares about each item, by action.

A "document" is one (user, item) pair and a "term" is an action id; ``n`` is
the count of an action in a pair. ``tf = n / pair total``; ``df(a)`` is the
total count of action ``a`` over all pairs and ``T`` the grand total, so
``idf = ln(T / df(a))``. The weight of an action in a pair is
``tf × idf × n × decay × action_weight``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.validity import strict_timestamp
from tagloom.sources.store import stored
from tagloom.operators.topn import top_n_per_group

DEFAULT_DECAY = 0.3     # constant decay factor of the weighting job
DECAY_RATE = 0.125      # per-day rate of the time decay exp(-rate × days)
PAIR = ["user_id", "item_id"]


def valid_actions(actions: DataFrame, action_dim: DataFrame) -> DataFrame:
    """Distinct behaviour rows with a user, a real ``yyyy-MM-dd HH:mm:ss`` time and a known action.

    Adds ``event_time`` (the time read as UTC) and ``action_id``. A valid time has one spelling, so rows are
    compared by ``event_time``, and the text isn't shuffled unless it is used.
    """
    ids = action_dim.select(F.col("action_id").alias("_aid"))
    return (
        actions.where(F.col("user_id").isNotNull())
        .withColumn("event_time", strict_timestamp("time"))
        .where(F.col("event_time").isNotNull())
        .join(ids, F.col("action_type") == F.col("_aid"), "left_semi")
        .dropDuplicates(["user_id", "item_id", "event_time", "action_type", "cate", "brand", "arrived_at"])
        .withColumn("action_id", F.col("action_type"))
    )


MICROS_PER_DAY = 86_400_000_000


def action_count_rollup(valid: DataFrame) -> DataFrame:
    """``n`` and the last action date per (user, item, action).

    The latest event is kept as its UTC day number, so the aggregation stays
    hash-based and map-side partial (a hot item's rows collapse before the
    shuffle) and its rows are small.
    """
    day = F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_DAY)).cast("int")
    return valid.groupBy("user_id", "item_id", "action_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.date_from_unix_date(F.max(day)).alias("last_action_date"),
    )


def action_count_map(rollup: DataFrame) -> DataFrame:
    """Per (user, item): a map action id → count, the shape upstream warehouses store."""
    return rollup.groupBy(*PAIR).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("action_id").cast("int"), F.col("n"))))).alias("tags")
    )


_DIGITS = r"\A[0-9]+\z"


def _usable(counts: DataFrame) -> Column:
    entries = F.map_entries("tags")
    ok = F.col("tags").isNotNull() & F.forall(
        entries,
        lambda e: e["key"].rlike(_DIGITS) & e["value"].rlike(_DIGITS) & e["value"].try_cast("bigint").isNotNull(),
    )
    return F.coalesce(ok, F.lit(False))


def cast_count_map(df: DataFrame, col: str = "tags") -> DataFrame:
    """``map<string,string>`` of action id → count to ``map<int,int>``; a non-number fails the job."""
    typed = F.transform_values(F.transform_keys(F.col(col), lambda k, v: k.cast("int")), lambda k, v: v.cast("int"))
    return df.withColumn(col, typed)


def rejected_counts(counts: DataFrame) -> DataFrame:
    """Count-map rows with a NULL map or any key or count that is not a plain integer."""
    return counts.where(~_usable(counts))


def usable_counts(counts: DataFrame, action_dim: DataFrame) -> DataFrame:
    """``(user_id, item_id, action_id, n)`` from count maps: repeats once, pairs' rows added.

    Maps cannot be compared, so a row's identity for de-duplication is its
    sorted entry list. Only actions of the dimension count.
    """
    ids = action_dim.select("action_id")
    rows = (
        counts.where(_usable(counts))
        .select(*PAIR, F.array_sort(F.map_entries("tags")).alias("entries"))
        .dropDuplicates()
        .select(*PAIR, F.explode("entries").alias("e"))
        .select(
            *PAIR,
            F.col("e.key").try_cast("int").alias("action_id"),
            F.col("e.value").try_cast("bigint").alias("n"),
        )
        .join(ids, "action_id", "left_semi")
    )
    return rows.groupBy(*PAIR, "action_id").agg(F.sum("n").alias("n"))


def action_idf(counts: DataFrame, action_dim: DataFrame) -> DataFrame:
    """Per action of the dimension: ``df`` (its total count), ``idf = ln(T/df)`` (0 when df is 0), weight.

    A table with one row per action, small enough to broadcast.
    """
    df_a = counts.groupBy("action_id").agg(F.sum("n").alias("df"))
    per_action = action_dim.select("action_id", "action_weight").join(df_a, "action_id", "left")
    total = F.sum("df").over(Window.partitionBy(F.lit(0)))
    return per_action.select(
        "action_id",
        "action_weight",
        F.coalesce("df", F.lit(0)).alias("df"),
        F.when(F.col("df") > 0, F.ln(total / F.col("df"))).otherwise(F.lit(0.0)).alias("idf"),
    )


def with_tf_idf(counts: DataFrame, action_dim: DataFrame) -> DataFrame:
    """Adds ``tf``, ``idf`` and ``action_weight`` to (user, item, action, n) rows with n > 0."""
    counts = stored(counts, "action_counts")
    idf = action_idf(counts, action_dim)
    pair_total = F.sum("n").over(Window.partitionBy(*PAIR))
    return (
        counts.where(F.col("n") > 0)
        .withColumn("tf", F.col("n") / pair_total)
        .join(idf.select("action_id", "idf", "action_weight"), "action_id")
    )


def tag_weights(counts: DataFrame, action_dim: DataFrame, decay: float | Column = DEFAULT_DECAY) -> DataFrame:
    """``tag_weight = tf × idf × n × decay × action_weight`` per (user, item, action) with n > 0."""
    scored = with_tf_idf(counts, action_dim)
    decay = decay if isinstance(decay, Column) else F.lit(decay)
    weight = F.col("tf") * F.col("idf") * F.col("n") * decay * F.col("action_weight")
    return scored.select(*PAIR, F.col("action_id").cast("int"), F.col("n").cast("bigint"), "tf", "idf", weight.alias("tag_weight"))


def decay_factor(date_col: str, as_of: str | dt.date, rate: float = DECAY_RATE) -> Column:
    """``exp(-rate × days from date to as_of)``: a weight of 1 is 0.367879 after 8 days at 0.125."""
    a = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return F.exp(-F.lit(rate) * F.datediff(a, F.col(date_col)))


def decayed_weights(rollup: DataFrame, action_dim: DataFrame, as_of, rate: float = DECAY_RATE) -> DataFrame:
    """``tf × idf × n × action_weight × exp(-rate × days since the last action)``."""
    scored = with_tf_idf(rollup, action_dim)
    weight = F.col("tf") * F.col("idf") * F.col("n") * F.col("action_weight") * decay_factor("last_action_date", as_of, rate)
    return scored.select(*PAIR, "action_id", weight.alias("weight"))


def action_tfidf_matrix(counts: DataFrame, action_dim: DataFrame) -> DataFrame:
    """Dense TF-IDF: every action of the dimension for every pair whose counts total more than 0.

    A pair's counts are gathered in one map, which has at most one entry for each action, and the
    pair then gets a row for every action: one shuffle and no join.
    """
    counts = stored(counts, "action_counts")
    action = F.struct(F.col("action_id").cast("int").alias("id"), "idf")
    actions = action_idf(counts, action_dim).agg(F.collect_list(action)).scalar()
    entry = F.struct(F.col("action_id").cast("int"), F.col("n").cast("bigint"))
    pairs = counts.groupBy(*PAIR).agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(entry)).alias("counts"))
    dense = pairs.where("total > 0").select(*PAIR, "total", "counts", F.explode(actions).alias("action"))
    n = F.coalesce(F.try_element_at("counts", F.col("action.id")), F.lit(0).cast("bigint"))
    return dense.select(*PAIR, F.col("action.id").alias("action_id"), n.alias("n"), (n / F.col("total") * F.col("action.idf")).alias("tfidf"))


def item_preference(weights: DataFrame, weight_col: str = "tag_weight") -> DataFrame:
    """Largest weight per (user, item)."""
    return weights.groupBy(*PAIR).agg(F.max(weight_col).alias("preference"))


def top_items(preferences: DataFrame, n: int = 1) -> DataFrame:
    """Each user's first ``n`` items by preference, ties by item id; salted against hot users."""
    ranked = top_n_per_group(
        preferences,
        ["user_id"],
        [F.col("preference").desc(), F.col("item_id").asc()],
        n,
        salt_col="item_id",
    )
    return ranked.select("user_id", "rank", "item_id", "preference")
