"""Tag catalogue jobs: maintenance, paging, describing tag rows, and the type tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import catalogue as C
from tagloom.operators.profiles import paginate
from tagloom.plans.common import AS_OF, Tables
from tagloom.plans.customer_value import order_tag_rows
from tagloom.plans.profiles import profile_tag_rows
from tagloom.session import new_run_dir
from tagloom.sources import store

CATALOGUE_SCHEMA = (
    "tag_id int, tag_rule int, tag_name string, tag_name_cn string, tag_level int, "
    "tag_level_second int, tag_id_string string, tag_status int"
)


def tag_catalog_maintenance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the catalogue edits and write the new catalogue as a new snapshot (never over its input)."""
    root = root or f"{new_run_dir(spark, 'catalogue')}/catalogue"
    t = Tables(spark, data_dir)
    store.write_snapshot(C.apply_catalogue_changes(t.tag_dict, t.tag_changes), root, sort_by=["tag_id"])
    return store.read_snapshot(spark, root, CATALOGUE_SCHEMA)


def tag_catalog_page(
    spark: SparkSession, data_dir: str, page: int = 0, size: int = 5, include_retired: bool = False
) -> DataFrame:
    """One page of the maintained catalogue in tag id order, hiding retired tags unless asked."""
    catalogue = tag_catalog_maintenance(spark, data_dir)
    shown = C.active_tags(catalogue, include_retired).select("tag_id", "tag_name", "tag_name_cn", "tag_status")
    return paginate(shown, "tag_id", page, size)


def computed_tag_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return order_tag_rows(spark, data_dir, as_of)


def tag_rows_described(spark: SparkSession, data_dir: str, tag_ids=None, level_second: int = 1) -> DataFrame:
    """Computed tag rows with dictionary metadata, for a list of tag ids or one type group."""
    return C.describe_tags(computed_tag_rows(spark, data_dir), Tables(spark, data_dir).tag_dict, tag_ids, level_second)


def tag_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Described tag rows (all type groups) with their family type and parent group."""
    t = Tables(spark, data_dir)
    described = C.describe_tags(computed_tag_rows(spark, data_dir), t.tag_dict, None, None)
    return C.tag_hierarchy(described, C.tag_types(t.tag_dict))


def tag_catalog_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag catalogue as its type tree, with the tags, unused tags and users under each branch."""
    t = Tables(spark, data_dir)
    return C.catalogue_tree(t.tags_type, t.tag_dict, profile_tag_rows(spark, data_dir))
