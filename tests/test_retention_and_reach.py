"""Abandoned carts, tier moves, group reach, streamed favourites and the nightly run. Rows in the small cases are made up."""

import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tagloom import schemas
from tagloom.operators.retention import abandoned_carts
from tagloom.plans import audiences, exports, retention, streams
from tagloom.plans.common import Tables
from tagloom.streaming import item_interest
from tests import compare as C


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(retention.abandoned_cart_audience, "abandoned_carts"), (retention.rfm_tier_migration, "rfm_tier_migration")])
def test_retention_jobs_match_reference_sql(spark, scale, job, sql):
    base = C.data_dir(scale)
    got, want = C.rows_of_spark(job(spark, base)), C.rows_of_duck(C.duck(base), C.sql_text(sql))
    assert want and C.same(got, want), C.diff(got, want)


def test_what_clears_a_cart(spark):
    rows = [
        ("u", "kept", 2, "10:00:00"), ("u", "kept", 2, "11:00:00"), ("u", "kept", 4, "10:30:00"), ("u", "kept", 1, "12:00:00"),
        ("u", "removed", 2, "10:00:00"), ("u", "removed", 3, "10:00:00"),
        ("u", "ordered", 4, "10:00:01"), ("u", "ordered", 2, "10:00:00"),
        ("u", "never", 4, "10:00:00"), (None, "guest", 2, "10:00:00"), ("u", "bad time", 2, "25:00:00"),
    ]
    actions = spark.createDataFrame([(u, i, a, f"2020-05-01 {t}") for u, i, a, t in rows * 2], "user_id string, item_id string, action_type int, time string")
    assert [(r.item_id, str(r.last_cart_time)) for r in abandoned_carts(actions).collect()] == [("kept", "2020-05-01 11:00:00")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_group_reach_of_stored_audiences(spark, scale):
    base = C.data_dir(scale)
    held = defaultdict(set)
    for r in audiences.audience_build_export(spark, base).collect():
        held[r.crowd_id].add(r.user_id)
    groups = defaultdict(set)
    for r in Tables(spark, base).crowds.collect():
        groups[r.crowd_group].add(r.crowd_id)
    users = {group: set().union(*(held[c] for c in crowds)) for group, crowds in groups.items()}
    got = {r.crowd_group: (r.audiences, r.reach, r.shared) for r in exports.audience_group_reach(spark, base).collect()}
    # so few users are counted exactly
    assert got == {g: (len(groups[g]), len(u), len(u & set().union(*(v for k, v in users.items() if k != g)))) for g, u in users.items()}


def favourites(rows, weights, size):
    """Each user's favourite items from all rows at once."""
    seen, last, worth = {tuple(r) for r in rows}, {}, defaultdict(list)
    for user, item, time, action, *_ in seen:
        parsed = C.dt.datetime.fromisoformat(time).date()
        worth[user, item].append((parsed, weights[action]))
        last[user] = max(last.get(user, parsed), parsed)
    found = defaultdict(list)
    for (user, item), acts in worth.items():
        value = sum(w * math.exp(-0.125 * (last[user] - day).days) for day, w in acts)
        found[user].append((-Decimal(value).quantize(Decimal("0.000001"), ROUND_HALF_UP), -max(day for day, _ in acts).toordinal(), item))
    return {user: [(item, float(-value)) for value, _, item in sorted(items)[:size]] for user, items in found.items()}


def test_favourites_do_not_depend_on_batches(spark, scratch):
    weights = {1: 2.0, 2: 4.0, 3: -3.0, 4: 6.0}
    dim = spark.createDataFrame([(a, w) for a, w in weights.items()], "action_id int, action_weight double")
    base = [("u1", "a", "2020-05-01 10:00:00", 1), ("u1", "b", "2020-05-09 10:00:00", 4)]
    base += [(f"u{i % 4}", f"i{i * 7 % 11}", f"2020-{1 + i % 5:02}-{1 + i * 13 % 28:02} 0{i % 9}:00:00", 1 + i % 4) for i in range(120)]
    stamp = C.dt.datetime(2020, 6, 1)
    rows = [(*r, 1, 1, stamp) for r in base]
    batches = [rows[60:], rows[:70], rows[20:40]]
    got = None
    for i, batch in enumerate(batches):
        # each delivery is a restart of the stream
        spark.createDataFrame(batch, schemas.USER_ACTIONS).coalesce(1).write.mode("append").parquet(f"{scratch}/in/user_actions.parquet")
        if i == 0:
            dim.selectExpr("action_id", "'' action_name", "action_weight", "0 action_tag_id").write.parquet(f"{scratch}/in/action_dim.parquet")
        got = streams.streaming_top_items(spark, f"{scratch}/in", 5, f"{scratch}/out")
    found = defaultdict(list)
    for r in sorted(got.collect()):
        found[r.user_id].append((r.item_id, r.preference))
        assert r.position == len(found[r.user_id])
    want = favourites(rows, weights, 5)
    assert found.keys() == want.keys()
    for user, items in want.items():
        assert [i for i, _ in found[user]] == [i for i, _ in items] and [p for _, p in found[user]] == pytest.approx([p for _, p in items], abs=2e-6)


def test_replayed_batch_counts_once(spark, scratch):
    # Actions made up for the test: a view on day 1 and an order eight days later.
    first = spark.createDataFrame([("u1", "a", 1, 2.0)], "user_id string, item_id string, day int, worth double")
    second = spark.createDataFrame([("u1", "b", 9, 6.0)], first.schema)
    for batch, actions in ((0, first), (0, first), (1, second), (1, second)):
        item_interest.add_batch(spark, actions, batch, f"{scratch}/favourites", 10)
    assert sorted(map(tuple, item_interest.read_favourites(spark, f"{scratch}/favourites").collect())) == [("u1", 1, "b", 6.0), ("u1", 2, "a", 0.735759)]


def test_favourites_with_repeats_no_item_and_an_empty_batch(spark, scratch):
    # Actions made up for the test.
    rows = [("u1", "a", 1, 2.0), ("u1", "a", 1, 2.0), ("u1", None, 1, 2.0), ("u2", "a", 3, -1.0), ("u2", "a", 3, 1.0)]
    actions = spark.createDataFrame(rows, "user_id string, item_id string, day int, worth double")
    for batch, some in enumerate((actions.limit(0), actions, actions.where("user_id = 'u1'"))):
        item_interest.add_batch(spark, some, batch, f"{scratch}/favourites", 10)
    found = item_interest.read_favourites(spark, f"{scratch}/favourites").orderBy("user_id", "position").collect()
    assert [*map(tuple, found)] == [("u1", 1, "a", 8.0), ("u1", 2, None, 4.0), ("u2", 1, "a", 0.0)]


def test_favourites_bring_users_together_once(spark):
    actions = spark.createDataFrame([("u1", "a", 1, 2.0)], "user_id string, item_id string, day int, worth double")
    plan = item_interest.interests(actions, 10, 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2  # by day, to add up repeats, and by user
