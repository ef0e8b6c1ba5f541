"""Rule codes → tag rows.

A tagging job first computes a rule code per user (``apply_rules``), then
names it through the tag dictionary (``tag_by_rule``): the dictionary rows of
one family are joined on the code, unknown and NULL codes drop out, and the
result is the canonical ``(user_id, tag_family, tag_value)`` tag row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.bands import first_match


def apply_rules(df: DataFrame, rules: Sequence[tuple[Column, int]], out: str = "tag_rule") -> DataFrame:
    """Add a rule code: the first matching condition wins; no match gives NULL."""
    return df.withColumn(out, first_match(rules))


def family_rows(tag_dict: DataFrame, family: str) -> DataFrame:
    """``(tag_rule, tag_name)`` of one dictionary family (rule codes are unique within a family)."""
    return tag_dict.where(F.col("tag_name_cn") == family).select("tag_rule", "tag_name")


def name_coded_tags(coded: DataFrame, tag_dict: DataFrame) -> DataFrame:
    """Tag rows from ``(user_id, tag_family, tag_rule, literal)`` rows of several families at once.

    Rows with a rule code are named through the dictionary (unknown codes
    drop out); rows with a literal value keep it. One join serves every family.
    """
    names = tag_dict.select(F.col("tag_name_cn").alias("tag_family"), F.col("tag_rule").alias("_rule"), "tag_name")
    joined = coded.join(
        names, (coded["tag_family"] == names["tag_family"]) & (coded["tag_rule"] == names["_rule"]), "left"
    )
    return joined.select(
        coded["user_id"], coded["tag_family"], F.coalesce(names["tag_name"], coded["literal"]).alias("tag_value")
    ).where(F.col("tag_value").isNotNull())


def tag_by_rule(
    coded: DataFrame,
    tag_dict: DataFrame,
    family: str,
    keep: Sequence[str] = (),
    rule_col: str = "tag_rule",
) -> DataFrame:
    """Name rule codes through the dictionary: inner join within one family.

    Returns ``user_id, tag_family, tag_value`` plus any ``keep`` columns.
    """
    names = family_rows(tag_dict, family)
    joined = coded.where(F.col(rule_col).isNotNull()).join(
        names, coded[rule_col] == names["tag_rule"], "inner"
    )
    return joined.select(
        "user_id",
        F.lit(family).alias("tag_family"),
        F.col("tag_name").alias("tag_value"),
        *keep,
    )


def literal_tags(df: DataFrame, family: str, value: Column) -> DataFrame:
    """Tag rows whose value is computed directly (families outside the dictionary)."""
    return df.select(
        "user_id", F.lit(family).alias("tag_family"), value.alias("tag_value")
    ).where(F.col("tag_value").isNotNull())


def enrich(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Left equi-join on shared key columns."""
    return left.join(right, on, "left")


def union_tags(*tag_rows: DataFrame) -> DataFrame:
    """Distinct union of several jobs' tag rows."""
    out = None
    for rows in tag_rows:
        rows = rows.select("user_id", "tag_family", "tag_value")
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()
