"""Recency, frequency and monetary value: metrics, 1-5 scores, weighted total, tiers and quantiles."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.bands import first_match

from tagloom.operators.tagging import literal_tags, tag_by_rule

MONEY = "decimal(18,2)"

@dataclass(frozen=True)
class RfmBands:
    """Score bands. ``recency`` holds the largest r of scores 5, 4, 3, 2 (r ≤ 0 scores NULL,
    above the last bound scores 1); ``frequency`` and ``monetary`` hold the smallest
    value of scores 5, 4, 3, 2 (below the last scores 1)."""

    recency: tuple = (3, 6, 9, 15)
    frequency: tuple = (100, 80, 50, 20)
    monetary: tuple = (10000, 8000, 5000, 2000)

# Weights of the R, F and M scores in the total, in tenths (0.6, 0.3, 0.1),
# so the total is computed exactly.
WEIGHTS_TENTHS = (6, 3, 1)

# Rule codes of the rfm family: key value, key retain, general value.
KEY_VALUE, KEY_RETAIN, GENERAL_VALUE = 1, 2, 3

def rfm_metrics(valid: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per buyer: ``r`` days from the last valid order to as_of, ``f`` orders, ``m`` exact amount sum."""
    from tagloom.operators.orders import user_order_summary

    return user_order_summary(valid, as_of).select("user_id", "r", "f", "m")

def _score(value: Column, bounds, at_least: bool) -> Column:
    rules = []
    for score, bound in zip((5, 4, 3, 2), bounds):
        rules.append((value >= bound if at_least else value <= bound, score))
    rules.append((F.lit(True), 1))
    return first_match(rules)

def rfm_scores(rfm: DataFrame, bands: RfmBands = RfmBands()) -> DataFrame:
    """Adds ``r_score``, ``f_score``, ``m_score`` (1-5) and the weighted ``total``.

    r of 0 or less has no score and so no total; a NULL m scores 1.
    """
    r_score = F.when(F.col("r") > 0, _score(F.col("r"), bands.recency, at_least=False))
    f_score = _score(F.col("f"), bands.frequency, at_least=True)
    m_score = F.when(F.col("m").isNull(), F.lit(1)).otherwise(_score(F.col("m"), bands.monetary, at_least=True))
    wr, wf, wm = WEIGHTS_TENTHS
    scored = rfm.withColumns(
        {"r_score": r_score.cast("int"), "f_score": f_score.cast("int"), "m_score": m_score.cast("int")}
    )
    total = (
        (F.col("r_score") * wr + F.col("f_score") * wf + F.col("m_score") * wm).cast("decimal(10,0)") / 10
    ).cast("double")
    return scored.withColumn("total", total)

def rfm_ranking(scored: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best totals, ties by user id; a top-k, not a global sort."""
    top = (
        scored.where(F.col("total").isNotNull())
        .orderBy(F.col("total").desc(), F.col("user_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("total").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "total")

def rfm_tier_rule(cuts: tuple[float, float] = (9, 5)) -> Column:
    """Tier code from ``total``: ≥ cuts[0] key value, ≥ cuts[1] key retain, else general value; NULL stays NULL."""
    top, mid = cuts
    t = F.col("total")
    return first_match([(t >= top, KEY_VALUE), (t >= mid, KEY_RETAIN), (t.isNotNull(), GENERAL_VALUE)])

def rfm_tier_rules(scored: DataFrame, cuts: tuple[float, float] = (9, 5)) -> DataFrame:
    return scored.withColumn("tag_rule", rfm_tier_rule(cuts))

def rfm_tags(scored: DataFrame, tag_dict: DataFrame, cuts: tuple[float, float] = (9, 5), keep=()) -> DataFrame:
    """Customer-value tier: total ≥ cuts[0] key value, ≥ cuts[1] key retain, else general value."""
    return tag_by_rule(rfm_tier_rules(scored, cuts), tag_dict, "rfm", keep=keep)

# Recency family: (lower bound of days, value); r below 10 includes 0 and negatives.
RECENCY_BANDS = ((None, "within_10d"), (10, "10_20d"), (20, "20_30d"), (30, "over_30d"))

def recency_tags(rfm: DataFrame, bands=RECENCY_BANDS) -> DataFrame:
    from tagloom.functions.bands import lower_bound_bands

    return literal_tags(rfm, "recency", lower_bound_bands(F.col("r"), bands))

def rfm_band_quantiles(rfm: DataFrame, qs=(0.2, 0.4, 0.6, 0.8), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of r, f and m in one aggregation pass.

    ``percentile_approx`` returns values of the data with a rank error of
    about 1/accuracy, using a mergeable sketch per partition (no sort).
    """
    q_arr = F.array(*[F.lit(q) for q in qs])
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), q_arr, accuracy).alias(c) for c in ("r", "f", "m")
    ]
    row = rfm.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("metric"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
            for c in ("r", "f", "m")
            for i, q in enumerate(qs)
        ]
    )
    return row.select(F.explode(entries).alias("e")).select("e.metric", "e.q", "e.value")
