"""The imported tag feed: normalisation and the current value per user and family.

"Current" keeps, for every (user, family), the rows with the latest
``updated_at``; rows sharing that stamp all count. The merge is associative,
commutative and idempotent, so applying the feed at once, in batches in any
order, or twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import is_blank, norm

CURRENT_COLUMNS = ["user_id", "tag_family", "tag_value", "updated_at"]


def normalise_feed(feed: DataFrame) -> DataFrame:
    """Drop NULL or blank values; trim and lower-case family and value."""
    return feed.where(~is_blank("tag_value")).select(
        "user_id",
        norm("tag_family").alias("tag_family"),
        norm("tag_value").alias("tag_value"),
        "updated_at",
    )


def current_tags(rows: DataFrame) -> DataFrame:
    """Latest rows per (user, family), one row per distinct (user, family, value).

    Rows are first collapsed per (user, family, value) with a partial
    aggregation, so a hot user or a bulk-load stamp shared by many rows is
    reduced map-side before the window sees it; the window then spans only the
    distinct values of one family.
    """
    per_value = rows.groupBy("user_id", "tag_family", "tag_value").agg(F.max("updated_at").alias("updated_at"))
    latest = F.max("updated_at").over(Window.partitionBy("user_id", "tag_family"))
    return (
        per_value.withColumn("_latest", latest)
        .where(F.col("updated_at") == F.col("_latest"))
        .select(*CURRENT_COLUMNS)
    )


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a normalised feed batch into a current-tag table by user and family."""
    rows = batch.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return current_tags(rows)


def feed_terms(feed: DataFrame) -> DataFrame:
    """Current ``family:value`` terms of every user, from a raw feed."""
    return terms_of(current_tags(normalise_feed(feed)))


def terms_of(tag_rows: DataFrame) -> DataFrame:
    """``(user_id, tag_family, term)`` with term = family:value."""
    return tag_rows.select(
        "user_id", "tag_family", F.concat_ws(":", "tag_family", "tag_value").alias("term")
    )
