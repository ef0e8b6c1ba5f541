"""Profile jobs: build, export as search documents, page, look up, range-scan and re-index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import profiles as P
from tagloom.operators.feed import current_tags, normalise_feed
from tagloom.plans.common import AS_OF, Tables
from tagloom.plans.customer_value import order_tag_rows
from tagloom.session import new_run_dir
from tagloom.sources import store

PROFILE_SCHEMA = "user_id string, user_tags map<string, array<string>>"
DOC_SCHEMA = "user_id string, user_tags string"


def profile_tag_rows(spark: SparkSession, data_dir: str, feed: DataFrame | None = None, as_of: str = AS_OF) -> DataFrame:
    """Tag rows of the order, RFM and spending jobs plus the current tags of ``feed``, by default the
    whole imported one (repeats allowed: profiles gather values as sets)."""
    feed = current_tags(normalise_feed(Tables(spark, data_dir).user_tag_feed if feed is None else feed))
    jobs = order_tag_rows(spark, data_dir, as_of, families=("loyalty", "order_daypart", "rfm", "spending"))
    cols = ["user_id", "tag_family", "tag_value"]
    return jobs.select(*cols).unionByName(feed.select(*cols))


def profiles(spark: SparkSession, data_dir: str, feed: DataFrame | None = None) -> DataFrame:
    return P.build_profiles(profile_tag_rows(spark, data_dir, feed))


def profile_build(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Gather every user's tags into one profile row and store the table sorted by user id.

    The sorted layout lets key-range scans skip files by their min/max statistics.
    """
    table = table or f"{new_run_dir(spark, 'profiles')}/profiles"
    store.write_snapshot(profiles(spark, data_dir), table, sort_by=["user_id"])
    return store.read_snapshot(spark, table, PROFILE_SCHEMA)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.serialize_tags(profiles(spark, data_dir))


def profile_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON search document per user; profiles that cannot be serialised are set aside.

    Every export is a new snapshot folder, so a rerun replaces the documents
    instead of adding copies.
    """
    out_dir = out_dir or new_run_dir(spark, "profile_export")
    built = store.checkpointed(profiles(spark, data_dir))
    P.rejected_profiles(built).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    docs = P.serialize_tags(built)
    snapshot = store.latest_snapshot(spark, f"{out_dir}/documents")
    snapshot = 0 if snapshot is None else snapshot + 1
    docs.write.mode("overwrite").json(store.snapshot_path(f"{out_dir}/documents", snapshot))
    return spark.read.schema(DOC_SCHEMA).json(store.snapshot_path(f"{out_dir}/documents", snapshot))


def profile_page(spark: SparkSession, data_dir: str, page: int = 0, size: int = 10) -> DataFrame:
    """One page of the search documents in user id order."""
    return P.paginate(documents(spark, data_dir), "user_id", page, size)


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profile cells of the users who wrote a dissatisfied review."""
    keys = Tables(spark, data_dir).goods_reviews.where(F.col("label") == 0).select("user_id").distinct()
    rows = profile_tag_rows(spark, data_dir).join(keys, "user_id", "left_semi")
    return P.profile_cells(P.build_profiles(rows))


def profile_range_scan_export(
    spark: SparkSession,
    data_dir: str,
    start: str = "6203000000050",
    stop: str = "6203000000100",
    out_dir: str | None = None,
) -> DataFrame:
    """Cells of the stored profiles whose user id lies in ``[start, stop)``, written to a folder."""
    out_dir = out_dir or new_run_dir(spark, "profile_range")
    stored = profile_build(spark, data_dir, f"{out_dir}/profiles")
    cells = P.profile_cells(P.scan_key_range(stored, start, stop))
    cells.write.mode("overwrite").parquet(f"{out_dir}/cells")
    return spark.read.schema("user_id string, tag_family string, tag_value string").parquet(f"{out_dir}/cells")


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users hold each family:value across the order jobs and the current feed.

    A health view of the tag store: empty or collapsing values show up before
    audiences built on them do.
    """
    rows = profile_tag_rows(spark, data_dir).dropDuplicates(["user_id", "tag_family", "tag_value"])
    return rows.groupBy("tag_family", "tag_value").agg(F.count(F.lit(1)).alias("users"))


def search_doc_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported search documents back to distinct tag rows, as a search index sees them."""
    return P.index_tag_docs(documents(spark, data_dir))
