"""The shared tag table: every tagging job replaces exactly its own families, and past states stay readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources.versions import read_parts, write_parts

TAG_TABLE_SCHEMA = "user_id string, item_id string, tag_value string, tag_family string"


def write_tag_families(tag_rows: DataFrame, path: str, families: list[str]) -> int:
    """Replace all rows of ``families`` by ``tag_rows`` and return the number of the write, counted from 1.

    Other families stay as they are, and an owned family without rows is empty afterwards. A row of a
    family the job does not own fails the write. Item-level tags (such as review sentiment) carry an
    ``item_id``; user-level tags leave it NULL.
    """
    item = F.col("item_id") if "item_id" in tag_rows.columns else F.lit(None).cast("string")
    return write_parts(tag_rows.select("user_id", item.alias("item_id"), "tag_value", "tag_family"), path, "tag_family", families)


def read_tag_table(
    spark: SparkSession, path: str, families: list[str] | None = None, with_item: bool = False, write: int | None = None
) -> DataFrame:
    """Tag rows as they are now, or as they were right after an earlier ``write``; only the files of ``families`` are read."""
    df = read_parts(spark, path, TAG_TABLE_SCHEMA, "tag_family", families, write)
    cols = ["user_id", "item_id", "tag_family", "tag_value"] if with_item else ["user_id", "tag_family", "tag_value"]
    return df.where(F.col("user_id").isNotNull()).select(*cols)
