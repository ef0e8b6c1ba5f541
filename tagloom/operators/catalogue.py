"""The tag catalogue: applying edits, describing tag rows, and the type tree.

Edits are applied as set operations rather than one statement at a time:
renames and deletes only ever touch ``tag_name`` and ``tag_status``, and an
insert only adds a tag whose (family, rule) no tag has, so the final state
depends only on each tag's last rename after its creation, whether any
delete follows its creation, and which insert of a (family, rule) came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import strip_ws
from tagloom.sources.store import stored

CATALOGUE_COLUMNS = [
    "tag_id", "tag_rule", "tag_name", "tag_name_cn", "tag_level", "tag_level_second", "tag_id_string", "tag_status",
]
ACTIVE, RETIRED = 1, -1
INSERTED_LEVEL = 2


def _ordered_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes (copies share change_id) with a normalised op and an applying order."""
    return (
        changes.dropDuplicates(["change_id"])
        .withColumn("op", F.lower(strip_ws("op")))
        .where(F.col("op").isin("insert", "rename", "delete"))
        .withColumn("_order", F.struct("changed_at", "change_id"))
    )


def apply_catalogue_changes(tag_dict: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, renames (NULL name does nothing) and soft deletes (status -1) in order.

    New tags get ``tag_id`` = previous largest id + 1 in applying order, level
    2, no id string and status 1. Changes form a small, ordered edit log; the
    only global ordering (numbering accepted inserts) runs over that log.
    """
    base = tag_dict.dropDuplicates(["tag_id"]).select(
        "tag_id", "tag_rule", "tag_name", "tag_name_cn", "tag_level", "tag_level_second", "tag_id_string",
        F.lit(ACTIVE).alias("tag_status"), F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint>").alias("_created"),
    )
    ordered = _ordered_changes(changes)
    existing = base.select("tag_name_cn", "tag_rule")
    inserts = ordered.where(F.col("op") == "insert").join(
        existing, (ordered["tag_name_cn"].eqNullSafe(existing["tag_name_cn"])) & (ordered["tag_rule"].eqNullSafe(existing["tag_rule"])), "left_anti"
    )
    first = F.row_number().over(Window.partitionBy("tag_name_cn", "tag_rule").orderBy("_order"))
    accepted = inserts.withColumn("_first", first).where(F.col("_first") == 1)
    max_id = tag_dict.agg(F.max("tag_id")).first()[0] or 0
    numbered = accepted.withColumn(
        "tag_id", (F.lit(max_id) + F.row_number().over(Window.orderBy("_order"))).cast("int")
    )
    new_tags = numbered.select(
        "tag_id", "tag_rule", "tag_name", "tag_name_cn", F.lit(INSERTED_LEVEL).alias("tag_level"), "tag_level_second",
        F.lit(None).cast("string").alias("tag_id_string"), F.lit(ACTIVE).alias("tag_status"), F.col("_order").alias("_created"),
    )
    tags = base.unionByName(new_tags)
    edits = ordered.where(F.col("op").isin("rename", "delete")).select(
        F.col("tag_id").alias("_tid"), "op", F.col("tag_name").alias("_new_name"), "_order"
    )
    applied = tags.join(edits, F.col("tag_id") == F.col("_tid"), "left")
    after_creation = F.col("_order").isNotNull() & (F.col("_created").isNull() | (F.col("_order") > F.col("_created")))
    rename = after_creation & (F.col("op") == "rename") & F.col("_new_name").isNotNull()
    summary = applied.groupBy(*[c for c in CATALOGUE_COLUMNS], "_created").agg(
        F.max(F.when(rename, F.struct(F.col("_order").alias("o"), F.col("_new_name").alias("name")))).alias("_last"),
        F.max(after_creation & (F.col("op") == "delete")).alias("_deleted"),
    )
    return summary.select(
        "tag_id", "tag_rule",
        F.coalesce(F.col("_last.name"), F.col("tag_name")).alias("tag_name"),
        "tag_name_cn", "tag_level", "tag_level_second", "tag_id_string",
        F.when(F.coalesce(F.col("_deleted"), F.lit(False)), F.lit(RETIRED)).otherwise(F.col("tag_status")).cast("int").alias("tag_status"),
    )


def active_tags(catalogue: DataFrame, include_retired: bool = False) -> DataFrame:
    return catalogue if include_retired else catalogue.where(F.col("tag_status") != RETIRED)


def describe_tags(tag_rows: DataFrame, tag_dict: DataFrame, tag_ids=None, level_second: int | None = 1) -> DataFrame:
    """Tag rows with their dictionary metadata, limited to listed tag ids or to one type group."""
    meta = tag_dict.select(
        F.col("tag_name_cn").alias("tag_family"), F.col("tag_name").alias("tag_value"),
        "tag_id", "tag_id_string", "tag_level_second",
    ).distinct()
    if tag_ids is not None:
        meta = meta.where(F.col("tag_id").isin(list(tag_ids)))
    elif level_second is not None:
        meta = meta.where(F.col("tag_level_second") == level_second)
    return tag_rows.join(meta, ["tag_family", "tag_value"]).select(
        "user_id", "tag_family", "tag_value", "tag_id", "tag_id_string", "tag_level_second"
    )


# Names of the type groups (``tag_level_second``) of the tag dictionary.
TYPE_GROUP_NAMES = {1: "customer_value", 2: "user_attribute", 3: "behaviour_preference"}


def tag_types(tag_dict: DataFrame, group_names: dict[int, str] = TYPE_GROUP_NAMES) -> DataFrame:
    """Two-level type tree derived from the dictionary.

    Level 1 is the type group (``tag_level_second``, parent 0); level 2 is the
    family, whose type id is the family number in ``tag_id_string``
    (``TG_<group>_<family>_<id>``) and whose parent is its group.
    """
    names = F.create_map(*[x for k, v in sorted(group_names.items()) for x in (F.lit(k), F.lit(v))])
    families = tag_dict.select(
        F.split("tag_id_string", "_")[2].try_cast("int").alias("type_id"),
        F.col("tag_name_cn").alias("type_name"),
        F.col("tag_level_second").alias("type_parent_id"),
    ).distinct()
    groups = tag_dict.select(
        F.col("tag_level_second").alias("type_id"),
        F.coalesce(names[F.col("tag_level_second")], F.concat(F.lit("group_"), F.col("tag_level_second").cast("string"))).alias("type_name"),
        F.lit(0).alias("type_parent_id"),
    ).distinct()
    return groups.withColumn("type_group", F.lit("type")).unionByName(families.withColumn("type_group", F.lit("type")))


def tag_hierarchy(described: DataFrame, types: DataFrame) -> DataFrame:
    """Described tag rows with both levels of the type tree: family type and its parent group."""
    fam = types.where(F.col("type_parent_id") != 0).select(
        F.col("type_name").alias("tag_family"), F.col("type_id").alias("family_type_id"), F.col("type_parent_id").alias("group_type_id")
    )
    grp = types.where(F.col("type_parent_id") == 0).select(
        F.col("type_id").alias("group_type_id"), F.col("type_name").alias("group_name")
    )
    tree = fam.join(grp, "group_type_id", "left")
    return described.join(tree, "tag_family", "left").select(
        *described.columns, "family_type_id", F.col("tag_family").alias("family_name"), "group_type_id", "group_name"
    )


def catalogue_tree(types: DataFrame, tag_dict: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """The type tree with the tags, unused tags and distinct users under each branch.

    Branches are the first-level types, their second-level types, and the families with tags in the
    latter; ``path`` joins their ids and the family with ``/``. Types without tags have zeros; tags whose
    type isn't in the tree count nowhere. ``tag_rows`` may repeat.
    """
    kinds = types.where("type_group = 'type'")
    first = kinds.where("type_parent_id = 0").select(F.col("type_id").cast("string").alias("top"), "type_name")
    second = kinds.select(F.col("type_parent_id").cast("string").alias("top"), "type_id", F.col("type_name").alias("name"))
    second = second.join(first.select("top"), "top").withColumn("path", F.concat_ws("/", "top", "type_id"))

    tags = tag_dict.join(second.select("top", "path", "type_id"), F.col("tag_level_second") == F.col("type_id"))
    family = F.concat_ws("/", "path", "tag_name_cn")
    tags = tags.select("tag_id", "tag_name", "tag_name_cn", F.array("top", "path", family).alias("paths"), family.alias("path"))
    branches = first.select(F.col("top").alias("path"), F.col("type_name").alias("name")).unionByName(second.select("path", "name"))
    branches = branches.unionByName(tags.select("path", F.col("tag_name_cn").alias("name")).distinct())

    holders = tag_rows.select("user_id", F.col("tag_family").alias("tag_name_cn"), F.col("tag_value").alias("tag_name"))
    held = stored(holders.join(tags, ["tag_name_cn", "tag_name"]).select("user_id", "tag_id", "paths").distinct(), "held_tags")
    users = held.select("user_id", F.explode("paths").alias("path")).distinct().groupBy("path").agg(F.count(F.lit(1)).alias("users"))
    used = held.select("tag_id").distinct().withColumn("used", F.lit(True))
    counts = (
        tags.select("tag_id", F.explode("paths").alias("path")).distinct().join(used, "tag_id", "left")
        .groupBy("path").agg(F.count(F.lit(1)).alias("tags"), F.count_if(F.col("used").isNull()).alias("unused_tags"))
    )
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tags", "unused_tags", "users")]
    return branches.join(counts, "path", "left").join(users, "path", "left").select("path", "name", *zero)
