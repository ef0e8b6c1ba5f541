"""Audience selection by tag terms, stored audience definitions, and member-set algebra.

Selections work on ``(user_id, tag_family, term)`` rows and return distinct
users. Term comparisons are on whole strings in code point order (Spark
compares strings by their UTF-8 bytes, which orders code points).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import norm, norm_text, strip_ws


def _distinct_terms(terms: Iterable[str]) -> list[str]:
    return sorted({norm_text(t) for t in terms})


def with_tag(terms: DataFrame, term: str) -> DataFrame:
    """Users holding one term."""
    return terms.where(F.col("term") == norm_text(term)).select("user_id").distinct()


def with_any(terms: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Users holding at least one of the terms."""
    return terms.where(F.col("term").isin(_distinct_terms(wanted))).select("user_id").distinct()


def with_all(terms: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Users holding every one of the terms (repeats count once)."""
    wanted = _distinct_terms(wanted)
    if not wanted:
        raise ValueError("with_all needs at least one term")
    return (
        terms.where(F.col("term").isin(wanted))
        .groupBy("user_id")
        .agg(F.count_distinct("term").alias("_n"))
        .where(F.col("_n") == len(wanted))
        .select("user_id")
    )


def in_range(terms: DataFrame, lo: str, hi: str, family: str | None = None) -> DataFrame:
    """Users with any term t where lo ≤ t ≤ hi in code point order; optionally within one family. Bounds are taken as given."""
    cond = F.col("term").between(lo, hi)
    if family is not None:
        cond = cond & (F.col("tag_family") == norm_text(family))
    return terms.where(cond).select("user_id").distinct()


_OPS = {
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
}


def compare(terms: DataFrame, op: str, bound: str, family: str | None = None) -> DataFrame:
    """Users with any term ``t op bound`` in code point order; optionally within one family. The bound is taken as given."""
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}")
    cond = _OPS[op](F.col("term"), F.lit(bound))
    if family is not None:
        cond = cond & (F.col("tag_family") == norm_text(family))
    return terms.where(cond).select("user_id").distinct()


def search_documents(docs: DataFrame, search: str, match: str = "all") -> DataFrame:
    """The search documents that hold all terms of ``search``, or any of them.

    Terms ``family:value`` are joined by ``|``; case, order, repeats and white space around them do not
    matter. Whole terms are compared. A search without terms finds nobody.
    """
    if match not in ("all", "any"):
        raise ValueError(f"match must be all or any, not {match!r}")
    wanted = [term for term in _distinct_terms(search.split("|")) if term]
    if not wanted:
        return docs.limit(0)
    terms = F.split(F.lower("user_tags"), r"\|", -1)
    held = [F.array_contains(terms, term) for term in wanted]
    return docs.where(reduce(and_ if match == "all" else or_, held))


# ------------------------------------------------------------ definitions

def parse_definitions(crowds: DataFrame) -> DataFrame:
    """Audience filters ``family:value|family:value`` → one row per definition.

    Columns: ``crowd_id``, ``terms`` (distinct normalised terms) and
    ``rejected`` (NULL filter, no piece, or a piece without ``:`` or with an
    empty family or value). Case and white space around terms do not matter.
    """
    pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col("tags"), F.lit("")), r"\|", -1), lambda p: norm(p)),
        lambda p: p != "",
    )
    parsed = F.transform(
        pieces,
        lambda p: F.struct(
            (F.instr(p, ":") > 0).alias("has_colon"),
            strip_ws(F.substring_index(p, ":", 1)).alias("family"),
            strip_ws(F.substr(p, F.instr(p, ":") + 1)).alias("value"),
        ),
    )
    bad = F.exists(parsed, lambda e: ~e["has_colon"] | (e["family"] == "") | (e["value"] == ""))
    rejected = F.col("tags").isNull() | (F.size(pieces) == 0) | bad
    terms = F.array_distinct(F.transform(parsed, lambda e: F.concat(e["family"], F.lit(":"), e["value"])))
    return crowds.select("crowd_id", F.when(~rejected, terms).alias("terms"), rejected.alias("rejected"))


def definition_terms(definitions: DataFrame) -> DataFrame:
    """``(crowd_id, term, n_terms)`` of accepted definitions."""
    return definitions.where(~F.col("rejected")).select(
        "crowd_id", F.explode("terms").alias("term"), F.size("terms").alias("n_terms")
    )


def build_members(terms: DataFrame, definitions: DataFrame) -> DataFrame:
    """Members of every accepted definition in one pass: users holding all its terms.

    Tag rows are matched once and counted per (audience, user) with a map-side
    partial aggregation.
    """
    matched = terms.select("user_id", "term").join(definition_terms(definitions), "term")
    return (
        matched.groupBy("crowd_id", "user_id")
        .agg(F.count_distinct("term").alias("_n"), F.first("n_terms").alias("_need"))
        .where(F.col("_n") == F.col("_need"))
        .select(F.col("crowd_id").cast("int"), "user_id")
    )


def members_of(members: DataFrame, crowd_id: int) -> DataFrame:
    return members.where(F.col("crowd_id") == crowd_id).select("user_id").distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.select("user_id").intersect(b.select("user_id"))


def union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.select("user_id").unionByName(b.select("user_id")).distinct()


def add_members(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Idempotent bulk insert into a member set."""
    cols = ["crowd_id", "user_id"]
    return stored.select(*cols).unionByName(batch.select(*cols)).distinct()


def audience_sizes(members: DataFrame, crowds: DataFrame) -> DataFrame:
    """Exact member count of every definition, 0 for rejected or empty ones."""
    counts = members.groupBy("crowd_id").agg(F.count_distinct("user_id").alias("size"))
    return (
        crowds.select("crowd_id")
        .distinct()
        .join(counts, "crowd_id", "left")
        .select("crowd_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
    )


def member_digests(members: DataFrame) -> DataFrame:
    """``crowd_id, members, digest_1, digest_2``: equal for equal member sets, whatever the order of the rows.

    ``members`` must be distinct.
    """
    return members.groupBy("crowd_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("user_id")).alias("digest_1"),
        F.bit_xor(F.xxhash64(F.lit(1), "user_id")).alias("digest_2"),
    )


def approx_audience_sizes(members: DataFrame, crowds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of every audience size (0 exactly when empty).

    Each task sends on one sketch of fixed size per audience.
    """
    est = members.groupBy("crowd_id").agg(F.approx_count_distinct("user_id", rsd).alias("est"))
    return (
        crowds.select("crowd_id")
        .distinct()
        .join(est, "crowd_id", "left")
        .select("crowd_id", F.coalesce("est", F.lit(0)).cast("double").alias("size_estimate"))
    )


def overlap_matrix(members: DataFrame) -> DataFrame:
    """Shared members, combined members and Jaccard ratio of every pair of non-empty audiences.

    Users are first grouped by their membership pattern (the sorted audience
    ids they belong to), so the pair counting works on distinct patterns with
    weights, whose pairs are added up before the shuffle. Pairs with no shared
    member get 0.
    """
    members = members.select("crowd_id", "user_id").distinct()
    sizes = members.groupBy("crowd_id").agg(F.count(F.lit(1)).alias("size"))
    patterns = (
        members.groupBy("user_id")
        .agg(F.array_sort(F.collect_list("crowd_id")).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    both = (
        patterns.select("weight", "pattern", F.explode("pattern").alias("crowd_a"))
        .select("weight", "crowd_a", F.explode(F.filter("pattern", lambda crowd: crowd > F.col("crowd_a"))).alias("crowd_b"))
        .groupBy("crowd_a", "crowd_b")
        .agg(F.sum("weight").alias("both_size"))
    )
    a = sizes.select(F.col("crowd_id").alias("crowd_a"), F.col("size").alias("size_a"))
    b = sizes.select(F.col("crowd_id").alias("crowd_b"), F.col("size").alias("size_b"))
    pairs = a.join(b, F.col("crowd_a") < F.col("crowd_b"))
    both_size = F.coalesce(F.col("both_size"), F.lit(0)).cast("bigint")
    either = (F.col("size_a") + F.col("size_b") - both_size).cast("bigint")
    return (
        pairs.join(both, ["crowd_a", "crowd_b"], "left")
        .select(
            F.col("crowd_a").cast("int"),
            F.col("crowd_b").cast("int"),
            both_size.alias("both_size"),
            either.alias("either_size"),
            (both_size / either).cast("double").alias("jaccard"),
        )
    )
