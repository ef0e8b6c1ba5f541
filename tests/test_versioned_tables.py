"""Tables in parts: past writes, untouched files, merged profiles, audience exports and pages. All rows are made up."""

import os

import pytest

from tagloom.operators import audiences as A
from tagloom.operators.numbering import number_pages, number_rows
from tagloom.sources import store, tag_table

TAGS = "user_id string, tag_family string, tag_value string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(folder):
    """Every data file below a folder with the time and size of its last change."""
    found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: (os.stat(path).st_mtime_ns, os.stat(path).st_size) for path in found}


def test_past_writes_of_the_tag_table_stay_readable(spark, scratch):
    table = f"{scratch}/tags"
    states = [
        (["loyalty", "odd: a/b"], [("u1", "loyalty", "repeat"), ("u1", "odd: a/b", "x")]),
        (["rfm"], [("u1", "rfm", "key_value")]),
        (["loyalty"], []),
        (["loyalty", "rfm"], [("u2", "loyalty", "churned"), ("u2", "rfm", "key_retain")]),
    ]
    assert rows(tag_table.read_tag_table(spark, table)) == []
    current, seen = {}, [[]]
    for number, (families, tags) in enumerate(states, 1):
        before = files(table)
        assert tag_table.write_tag_families(spark.createDataFrame(tags, TAGS), table, families) == number
        assert before.items() <= files(table).items()
        current = {family: held for family, held in current.items() if family not in families}
        for row in tags:
            current.setdefault(row[1], []).append(row)
        seen.append(sorted((row for held in current.values() for row in held), key=repr))
    for number, want in enumerate(seen):
        assert rows(tag_table.read_tag_table(spark, table, write=number)) == want
    assert rows(tag_table.read_tag_table(spark, table)) == seen[-1]
    assert rows(tag_table.read_tag_table(spark, table, ["loyalty"], write=1)) == [("u1", "loyalty", "repeat")]
    with pytest.raises(ValueError, match="no write 5"):
        tag_table.read_tag_table(spark, table, write=5)


def test_a_failed_write_changes_nothing(spark, scratch):
    table = f"{scratch}/tags"
    tag_table.write_tag_families(spark.createDataFrame([("u1", "rfm", "a")], TAGS), table, ["rfm"])
    for family in ("loyalty", None):
        with pytest.raises(Exception, match="outside the owned parts"):
            tag_table.write_tag_families(spark.createDataFrame([("u2", "rfm", "b"), ("u2", family, "c")], TAGS), table, ["rfm"])
    assert rows(tag_table.read_tag_table(spark, table)) == [("u1", "rfm", "a")]
    assert tag_table.write_tag_families(spark.createDataFrame([("u2", "rfm", "b")], TAGS), table, ["rfm"]) == 2


def test_row_numbers_and_pages(spark):
    values = [(i * 7 % 100, None if i % 9 == 0 else f"g{i % 3}") for i in range(100)]
    df = spark.createDataFrame(values, "id int, g string").repartition(5)
    assert [r.position for r in sorted(number_rows(df, ["id"]).collect())] == list(range(1, 101))
    got = rows(number_rows(df, ["id"], ["g"], "place", "size"))
    want = []
    for g in {g for _, g in values}:
        ids = sorted(i for i, other in values if other == g)
        want += [(i, g, place, len(ids)) for place, i in enumerate(ids, 1)]
    assert got == sorted(want, key=repr)
    pages = sorted((r.position, r.page, r.id) for r in number_pages(df, "id", 30).collect())
    assert pages == [(i + 1, i // 30, i) for i in range(100)]
    assert number_pages(df.limit(0), "id", 30).count() == 0


def test_only_large_partitions_are_split(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_FILE", 100)
    df = spark.range(1010).selectExpr("id", "if(id < 10, 'small', 'large') day").repartition(6)
    # so small a table would go to one task in any case
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.dealt_by_size(df, "day", "id").write.partitionBy("day").parquet(f"{scratch}/days")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    small, large = (len(files(f"{scratch}/days/day={day}")) for day in ("small", "large"))
    assert small == 1 and 2 <= large <= 10 and spark.read.parquet(f"{scratch}/days").count() == 1010


def test_searched_documents_hold_whole_terms(spark):
    docs = [("u1", "job:Service|rank:owner"), ("u2", "job:service_lead|rank:owner"), ("u3", "rank:owner"), ("u4", "")]
    df = spark.createDataFrame(docs, "user_id string, user_tags string")

    def found(search, match="all"):
        return [r.user_id for r in sorted(A.search_documents(df, search, match).collect())]

    assert found("job:service|rank:owner") == found(" RANK:owner||job:SERVICE |rank:owner") == ["u1"]
    assert found("job:service|rank:owner", "any") == ["u1", "u2", "u3"]
    assert found("") == found(" | ", "any") == found("job") == []
    with pytest.raises(ValueError):
        A.search_documents(df, "a:b", "none")
