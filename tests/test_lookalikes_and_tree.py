"""Lookalikes of audiences and the catalogue tree, against plain Python. Rows in the small cases are made up."""

import math
from collections import defaultdict

import pytest

from tagloom.operators.audiences import parse_definitions
from tagloom.operators.catalogue import catalogue_tree
from tagloom.operators.lookalikes import lookalikes
from tagloom.plans import audiences, catalogue, profiles
from tagloom.plans.common import Tables
from tests import compare as C


def ranked(held, members, size):
    """Scores of every user for every audience, one by one."""
    n = defaultdict(int)
    for terms in held.values():
        for t in terms:
            n[t] += 1
    found = {}
    for crowd, inside in members.items():
        s = defaultdict(int)
        for user in inside:
            for t in held[user]:
                s[t] += 1
        lift = {t: math.log((s[t] + 1) / (len(inside) + 2) / ((n[t] + 1) / (len(held) + 2))) for t in n}
        scores = sorted((-round(sum(lift[t] for t in terms), 6), user) for user, terms in held.items() if user not in inside)
        found |= {(crowd, i): (user, -score) for i, (score, user) in enumerate(scores[:size], 1)}
    return found


def gathered(rows):
    sets = defaultdict(set)
    for key, value in rows:
        sets[key].add(value)
    return sets


def check(got, want):
    got = {(r.crowd_id, r.position): (r.user_id, r.score) for r in got.collect()}
    assert got.keys() == want.keys()
    for place, (user, score) in want.items():
        assert got[place][0] == user and math.isclose(got[place][1], score, abs_tol=2e-6), (place, got[place], user, score)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lookalikes_of_stored_audiences(spark, scale):
    base = C.data_dir(scale)
    held = gathered((r.user_id, f"{r.tag_family}:{r.tag_value}") for r in audiences.tag_feed_upsert(spark, base).collect())
    members = gathered((r.crowd_id, r.user_id) for r in audiences.audience_build_export(spark, base).collect())
    assert members
    check(audiences.lookalike_audience(spark, base, 20), ranked(held, members, 20))


def test_lookalikes_with_ties_and_few_users(spark):
    held = {f"u{i:02d}": {"a:1", "b:1"} if i < 3 else {"b:1"} if i < 20 else {"c:1", "b:2"} for i in range(30)}
    terms = spark.createDataFrame([(u, t) for u, ts in held.items() for t in ts] * 2, "user_id string, term string")
    crowds = spark.createDataFrame([(1, "a:1"), (2, "b:1"), (3, "z:9"), (4, None)], "crowd_id int, tags string")
    members = {1: {u for u in held if "a:1" in held[u]}, 2: {u for u in held if "b:1" in held[u]}}
    for size in (5, 100):
        check(lookalikes(terms, parse_definitions(crowds), size), ranked(held, members, size))
    assert lookalikes(terms.limit(0), parse_definitions(crowds)).count() == 0


def test_lookalikes_scored_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("tagloom.operators.lookalikes.SCORES_PER_TASK", 3)
    held = {f"u{i:02d}": {f"a:{i % 3}", f"b:{i % 5}", f"c:{i % 7}"} for i in range(60)}
    terms = spark.createDataFrame([(u, t) for u, ts in held.items() for t in ts], "user_id string, term string")
    crowds = spark.createDataFrame([(1, "a:1"), (2, "b:2|c:3"), (3, "c:6")], "crowd_id int, tags string")
    wanted = {1: {"a:1"}, 2: {"b:2", "c:3"}, 3: {"c:6"}}
    members = {crowd: {u for u in held if need <= held[u]} for crowd, need in wanted.items()}
    check(lookalikes(terms, parse_definitions(crowds), 15), ranked(held, members, 15))


def test_tree_branches(spark):
    types = spark.createDataFrame(
        [(101, "value", 0, "type"), (102, "empty", 0, "type"), (1, "orders", 101, "type"), (2, "other", 101, "type"), (9, "stray", 999, "type"), (201, "text", 0, "value_type")],
        "type_id long, type_name string, type_parent_id long, type_group string",
    )
    tags = spark.createDataFrame([(1, "gold", "rank", 1), (2, "none", "rank", 1), (3, "night", "hours", 1), (4, "lost", "rank", 9)], "tag_id int, tag_name string, tag_name_cn string, tag_level_second int")
    held = [("u1", "rank", "gold"), ("u1", "hours", "night"), ("u2", "rank", "gold"), ("u2", "rank", "Gold"), ("u3", "rank", "lost")]
    rows = spark.createDataFrame(held * 2, "user_id string, tag_family string, tag_value string")
    assert sorted(map(tuple, catalogue_tree(types, tags, rows).collect())) == [
        ("101", "value", 3, 1, 2), ("101/1", "orders", 3, 1, 2), ("101/1/hours", "hours", 1, 0, 1), ("101/1/rank", "rank", 2, 1, 2),
        ("101/2", "other", 0, 0, 0), ("102", "empty", 0, 0, 0),
    ]


def test_tree_of_the_catalogue(spark):
    base = C.data_dir("sf0.001")
    holders = defaultdict(set)
    for r in profiles.profile_build(spark, base).collect():
        for family, values in r.user_tags.items():
            for value in values:
                holders[family, value].add(r.user_id)
    t = Tables(spark, base)
    parents = {r.type_id: r.type_parent_id for r in t.tags_type.where("type_group = 'type'").collect()}
    want = {str(i): [set(), 0, set()] for i, parent in parents.items() if parent == 0}
    want |= {f"{parent}/{i}": [set(), 0, set()] for i, parent in parents.items() if parents.get(parent) == 0}
    for tag in t.tag_dict.collect():
        top = parents.get(tag.tag_level_second)
        if parents.get(top) == 0:
            users = holders[tag.tag_name_cn, tag.tag_name]
            branch = f"{top}/{tag.tag_level_second}"
            for path in (str(top), branch, f"{branch}/{tag.tag_name_cn}"):
                entry = want.setdefault(path, [set(), 0, set()])
                entry[0].add(tag.tag_id)
                entry[1] += not users
                entry[2] |= users
    got = {r.path: (r.tags, r.unused_tags, r.users) for r in catalogue.tag_catalog_tree(spark, base).collect()}
    assert got == {path: (len(ids), unused, len(users)) for path, (ids, unused, users) in want.items()}
