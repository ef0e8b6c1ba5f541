"""Stores that other systems read: profiles merged by user, audience exports, the audience list and searches in pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import audiences as A
from tagloom.operators import profiles as P
from tagloom.operators.feed import feed_terms
from tagloom.operators.numbering import number_pages
from tagloom.operators.reach import SUMMARY_SCHEMA, audience_summaries, group_reach
from tagloom.plans.audiences import audience_sizes
from tagloom.plans.common import Tables
from tagloom.plans.profiles import PROFILE_SCHEMA, documents
from tagloom.session import new_run_dir
from tagloom.sources import store
from tagloom.sources.versions import last_write, read_parts, read_rows, upsert_rows, write_parts

MEMBER_SCHEMA = "crowd_id int, user_id string"


def merge_profiles(spark: SparkSession, table: str, profiles: DataFrame) -> DataFrame:
    """Merge the new and changed ones of ``profiles`` into a stored table by user id; other profiles stay as they are.

    A merged profile replaces the stored one as a whole. Returns every profile of the table after the
    merge, and whether it was inserted, replaced or kept. Only the files that hold a merged user are written.
    """
    changes = store.stored(P.changed_profiles(read_rows(spark, table, PROFILE_SCHEMA), profiles), "profile_changes")
    upsert_rows(changes.select("user_id", "user_tags"), table, "user_id")
    merged = read_rows(spark, table, PROFILE_SCHEMA).join(changes.select("user_id", "change"), "user_id", "left")
    return merged.select("user_id", "user_tags", F.coalesce("change", F.lit("kept")).alias("change"))


def refresh_export(spark: SparkSession, members: DataFrame, export: str) -> DataFrame:
    """Export the members of the audiences whose member sets changed since the last export to this folder.

    Each set is compared by a digest kept with the export, so unchanged audiences are neither read nor
    written. An audience that lost its last member is emptied. Returns the members exported.
    """
    members = store.stored(members.select(F.col("crowd_id").cast("int"), "user_id").distinct(), "members")
    digests = store.stored(A.member_digests(members), "member_digests")
    before = store.read_snapshot(spark, f"{export}/digests", digests.schema)
    before = digests.limit(0) if before is None else before
    same = digests.join(before, digests.columns, "left_semi").select("crowd_id")
    changed = digests.select("crowd_id").union(before.select("crowd_id")).distinct().join(same, "crowd_id", "left_anti")
    crowds = [row.crowd_id for row in changed.collect()]
    if crowds:
        write_parts(members.where(F.col("crowd_id").isin(crowds)), f"{export}/members", "crowd_id", crowds)
        store.write_snapshot(digests, f"{export}/digests")
    return read_parts(spark, f"{export}/members", MEMBER_SCHEMA, "crowd_id", crowds)


def audience_search_documents(
    spark: SparkSession, data_dir: str, search: str = "browse_daypart:afternoon|rank:owner", match: str = "all", size: int = 10
) -> DataFrame:
    """The search documents of the users who hold all terms of a search, or any of them, in pages of ``size``."""
    return number_pages(A.search_documents(documents(spark, data_dir), search, match), "user_id", size)


def audience_catalog_refresh(spark: SparkSession, data_dir: str, size: int = 5, table: str | None = None) -> DataFrame:
    """The list of stored audiences with their true sizes, written as the list's new state and numbered in pages."""
    table = table or f"{new_run_dir(spark, 'audience_list')}/audiences"
    crowds = Tables(spark, data_dir).crowds
    sizes = audience_sizes(spark, data_dir).withColumnRenamed("size", "crowd_count")
    listed = crowds.drop("crowd_count").join(sizes, "crowd_id").select(*crowds.columns)
    listed = number_pages(listed, "crowd_id", size)
    store.write_snapshot(listed, table)
    return store.read_snapshot(spark, table, listed.schema)


def store_summaries(members: DataFrame, table: str) -> None:
    """Store one small summary for each audience in ``members``; those of other audiences stay as they are."""
    summaries = store.stored(audience_summaries(members), "audience_summaries")
    write_parts(summaries, table, "crowd_id", [row.crowd_id for row in summaries.select("crowd_id").collect()])


def audience_group_reach(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """How many users each group of audiences reaches, from the stored summaries in ``table``.

    Without stored summaries, those of all audiences are written first.
    """
    table = table or f"{new_run_dir(spark, 'audience_summaries')}/summaries"
    tables = Tables(spark, data_dir)
    if not last_write(spark, table):
        store_summaries(A.build_members(feed_terms(tables.user_tag_feed), A.parse_definitions(tables.crowds)), table)
    return group_reach(tables.crowds, read_parts(spark, table, SUMMARY_SCHEMA, "crowd_id"))
