"""Audience jobs: selection by tag terms, stored audience definitions, sizes and set algebra.

Users and their terms are the current feed terms (latest value per user and
family, normalised), as the tag feed upsert maintains them.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import audiences as A
from tagloom.operators.feed import feed_terms
from tagloom.operators.lookalikes import lookalikes
from tagloom.plans.common import Tables
from tagloom.session import new_run_dir
from tagloom.sources import store
from tagloom.streaming.feed_upsert import read_current, run_feed_upsert

DEFAULT_TERMS = ("job:service", "rank:owner")


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_terms(Tables(spark, data_dir).user_tag_feed)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.build_members(feed_terms(t.user_tag_feed), A.parse_definitions(t.crowds))


def tag_feed_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the tag feed into the stored current-tag table (restart-safe) and return it."""
    table = (table or f"{new_run_dir(spark, 'tag_feed')}/current_tags").rstrip("/")
    run_feed_upsert(spark, data_dir, table, f"{table}_progress/{zlib.crc32(data_dir.rstrip('/').encode()):08x}")
    return read_current(spark, table)


def audience_single_tag(spark: SparkSession, data_dir: str, term: str = "job:service") -> DataFrame:
    return A.with_tag(_terms(spark, data_dir), term)


def audience_any_tags(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    return A.with_any(_terms(spark, data_dir), list(terms))


def audience_all_tags(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    return A.with_all(_terms(spark, data_dir), list(terms))


def audience_tag_range(
    spark: SparkSession, data_dir: str, lo: str = "city_tier:10", hi: str = "city_tier:3", family: str | None = None
) -> DataFrame:
    return A.in_range(_terms(spark, data_dir), lo, hi, family)


def audience_tag_compare(
    spark: SparkSession, data_dir: str, op: str = ">", bound: str = "job:service", family: str | None = None
) -> DataFrame:
    return A.compare(_terms(spark, data_dir), op, bound, family)


def audience_build_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of every stored definition in one pass, exported one folder per audience.

    Rejected definitions are listed beside the export.
    """
    out_dir = out_dir or new_run_dir(spark, "audiences")
    t = Tables(spark, data_dir)
    definitions = A.parse_definitions(t.crowds)
    definitions.where("rejected").select("crowd_id").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    members = A.build_members(feed_terms(t.user_tag_feed), definitions)
    members.hint("rebalance", "crowd_id").write.mode("overwrite").partitionBy("crowd_id").parquet(f"{out_dir}/members")
    return read_members(spark, f"{out_dir}/members")


def read_members(spark: SparkSession, path: str, crowd_id: int | None = None) -> DataFrame:
    df = spark.read.schema("user_id string, crowd_id int").parquet(path)
    if crowd_id is not None:
        df = df.where(F.col("crowd_id") == crowd_id)
    return df.select("crowd_id", "user_id")


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audience_sizes(_members(spark, data_dir), Tables(spark, data_dir).crowds)


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_audience_sizes(_members(spark, data_dir), Tables(spark, data_dir).crowds)


def audience_intersection(spark: SparkSession, data_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    members = _members(spark, data_dir)
    return A.intersect(A.members_of(members, a), A.members_of(members, b))


def audience_union(spark: SparkSession, data_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    members = _members(spark, data_dir)
    return A.union(A.members_of(members, a), A.members_of(members, b))


def audience_members_of(spark: SparkSession, data_dir: str, crowd: int = 1, out_dir: str | None = None) -> DataFrame:
    """All members of one audience, read from the part of the member store that holds them.

    ``out_dir`` is the folder of an earlier :func:`audience_build_export`; without one there, all audiences are built first.
    """
    out_dir = out_dir or new_run_dir(spark, "member_store")
    if not store.path_exists(spark, f"{out_dir}/members/_SUCCESS"):
        audience_build_export(spark, data_dir, out_dir)
    return read_members(spark, f"{out_dir}/members", crowd).select("user_id").distinct()


def audience_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.overlap_matrix(_members(spark, data_dir))


def lookalike_audience(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """For every stored audience, the ``size`` users outside it who resemble its members most."""
    return lookalikes(_terms(spark, data_dir), A.parse_definitions(Tables(spark, data_dir).crowds), size)


def merge_member_batch(spark: SparkSession, store_path: str, batch: DataFrame) -> DataFrame:
    """Add a batch of (crowd_id, user_id) rows to the member store in place, without duplicates.

    Only the audiences the batch touches are rewritten (dynamic partition
    overwrite); the merged rows are checkpointed first, so the partitions being
    replaced are not also being read.
    """
    batch = batch.select(F.col("crowd_id").cast("int"), "user_id")
    touched = batch.select("crowd_id").distinct()
    stored = read_members(spark, store_path).join(touched, "crowd_id", "left_semi")
    merged = store.checkpointed(A.add_members(stored, batch))
    (
        merged.hint("rebalance", "crowd_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("crowd_id")
        .parquet(store_path)
    )
    return read_members(spark, store_path)
