"""Order-based jobs: order portrait, day parts, loyalty, RFM scoring and tiers, recency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.bands import lower_bound_bands
from tagloom.operators import orders as O
from tagloom.operators import rfm as R
from tagloom.operators.segments import spending_rule
from tagloom.operators.tagging import name_coded_tags
from tagloom.plans.common import AS_OF, Tables, tasks_for
from tagloom.session import new_run_dir
from tagloom.sources.tag_table import read_tag_table, write_tag_families


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.valid_orders(Tables(spark, data_dir).shop_orders)


def rfm_scorecard(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per buyer r, f, m with their 1-5 scores and the weighted total."""
    scored = R.rfm_scores(R.rfm_metrics(_valid(spark, data_dir), as_of))
    return scored.select("user_id", "r", "f", "m", "r_score", "f_score", "m_score", "total")


def order_portrait(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """First/last order dates, days since each, largest amount and order count per buyer."""
    return O.order_portrait(_valid(spark, data_dir), as_of)


def daypart_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per buyer in the forenoon, afternoon, night and early morning."""
    return O.daypart_counts_of(O.user_order_summary(_valid(spark, data_dir), AS_OF))


ORDERS_PER_TASK = 100_000  # a task tags at most about so many buyers
ORDER_FAMILIES = ("loyalty", "order_daypart", "rfm", "spending", "recency")


def coded_tag(family: str, rule=None, literal=None):
    """One coded tag of a summary row: a family with a rule code or a literal value."""
    return F.struct(
        F.lit(family).alias("tag_family"),
        (F.lit(None) if rule is None else rule).cast("int").alias("tag_rule"),
        (F.lit(None) if literal is None else literal).cast("string").alias("literal"),
    )


def order_tag_rows(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, families=ORDER_FAMILIES, rfm_cuts=(9, 5)
) -> DataFrame:
    """Every order-based family of every buyer from one per-buyer summary, in one pass.

    Each summary row yields its rule codes (loyalty, up to four day parts,
    RFM tier, spending level) and its literal recency band; one dictionary
    join names all coded families. Not stored.

    Buyers are dealt out, so that one task compares the tags of a bounded number of them.
    """
    t = Tables(spark, data_dir)
    summary = R.rfm_scores(O.user_order_summary(O.valid_orders(t.shop_orders), as_of))
    summary = summary.repartition(tasks_for(t.shop_orders, ORDERS_PER_TASK), "user_id")
    entries = []
    if "loyalty" in families:
        entries.append(coded_tag("loyalty", O.loyalty_rule()))
    if "order_daypart" in families:
        entries += [coded_tag("order_daypart", F.when(F.col("orders_with_hour") > 0, c)) for c in O.daypart_rule_columns()]
    if "rfm" in families:
        entries.append(coded_tag("rfm", R.rfm_tier_rule(rfm_cuts)))
    if "spending" in families:
        entries.append(coded_tag("spending", spending_rule(F.col("m"))))
    if "recency" in families:
        entries.append(coded_tag("recency", None, lower_bound_bands(F.col("r"), R.RECENCY_BANDS)))
    coded = summary.select("user_id", F.explode(F.array(*entries)).alias("e")).select("user_id", "e.*")
    coded = coded.where(F.col("tag_rule").isNotNull() | F.col("literal").isNotNull())
    return name_coded_tags(coded, t.tag_dict).dropDuplicates()


def order_behavior_tag_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Loyalty and order day-part tag rows of every buyer (not stored)."""
    return order_tag_rows(spark, data_dir, as_of, families=("loyalty", "order_daypart"))


def order_behavior_tagging(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, tag_table: str | None = None
) -> DataFrame:
    """Tag buyers' loyalty and order day parts and store them in the shared tag table.

    Orders with an unparsable finish time are written aside as rejected; only
    the loyalty and order_daypart families of the tag table are replaced.
    """
    run = new_run_dir(spark, "order_behavior")
    tag_table = tag_table or f"{run}/tags"
    t = Tables(spark, data_dir)
    O.rejected_orders(t.shop_orders).write.mode("overwrite").parquet(f"{run}/rejected_orders")
    families = ["loyalty", "order_daypart"]
    write_tag_families(order_behavior_tag_rows(spark, data_dir, as_of), tag_table, families)
    return read_tag_table(spark, tag_table, families)


def rfm_tag_rows(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, cuts=(9, 5), keep=()
) -> DataFrame:
    t = Tables(spark, data_dir)
    scored = R.rfm_scores(R.rfm_metrics(O.valid_orders(t.shop_orders), as_of))
    return R.rfm_tags(scored, t.tag_dict, cuts, keep=keep)


def rfm_tagging(spark: SparkSession, data_dir: str, as_of: str = AS_OF, tag_table: str | None = None) -> DataFrame:
    """Score every buyer on RFM and store the customer-value tier (family rfm)."""
    tag_table = tag_table or f"{new_run_dir(spark, 'rfm')}/tags"
    write_tag_families(rfm_tag_rows(spark, data_dir, as_of), tag_table, ["rfm"])
    return read_tag_table(spark, tag_table, ["rfm"])


def top_rfm_tier_audience(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, cuts=(3, 2)
) -> DataFrame:
    """Which customers are in the top RFM tier? Score, tag and select them in one plan.

    The reference's top cut (9) is unreachable since totals peak at 5, so the
    cuts are parameters.
    """
    tagged = rfm_tag_rows(spark, data_dir, as_of, cuts=cuts, keep=["total"])
    return tagged.where(F.col("tag_value") == "key_value").select("user_id", "total")


def rfm_top_customers(spark: SparkSession, data_dir: str, as_of: str = AS_OF, n: int = 100) -> DataFrame:
    """The n buyers with the highest weighted RFM total."""
    scored = R.rfm_scores(R.rfm_metrics(_valid(spark, data_dir), as_of))
    return R.rfm_ranking(scored, n)


def rfm_band_quantiles(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate quintile cut points of r, f and m, for re-fitting the score bands."""
    return R.rfm_band_quantiles(R.rfm_metrics(_valid(spark, data_dir), as_of))


def recency_tags(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency family: days since the last order, in four bands."""
    return R.recency_tags(R.rfm_metrics(_valid(spark, data_dir), as_of))
