"""Worked cases on small hand-made rows: band edges, NULLs, ties, repeats and empty inputs.

Every row in this module is made up for the tests.
"""

import datetime as dt
import hashlib
import math
import re

from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.functions.split import split_label
from tagloom.functions.text import tokenize
from tagloom.functions.validity import strict_date, strict_timestamp
from tagloom.operators import audiences as A
from tagloom.operators import orders as O
from tagloom.operators import rfm as R
from tagloom.operators import segments as S
from tagloom.operators import weights as W
from tagloom.operators.topn import top_n_per_group

DICT_ROWS = [
    (1, 242, 2, "key_value", 1, "TG_01_01_242", "rfm"), (2, 243, 2, "key_retain", 1, "TG_01_01_243", "rfm"),
    (3, 244, 2, "general_value", 1, "TG_01_01_244", "rfm"), (4, 245, 2, "general_retain", 1, "TG_01_01_245", "rfm"),
    (1, 246, 2, "high", 1, "TG_01_02_246", "spending"), (2, 247, 2, "normal", 1, "TG_01_02_247", "spending"),
    (3, 248, 2, "low", 1, "TG_01_02_248", "spending"), (1, 251, 2, "churned", 1, "TG_01_04_251", "loyalty"),
    (2, 252, 2, "repeat", 1, "TG_01_04_252", "loyalty"), (0, 256, 2, "undetermined", 1, "TG_01_06_256", "order_daypart"),
    (1, 257, 2, "forenoon", 1, "TG_01_06_257", "order_daypart"), (2, 258, 2, "afternoon", 1, "TG_01_06_258", "order_daypart"),
    (3, 259, 2, "night", 1, "TG_01_06_259", "order_daypart"), (4, 260, 2, "early_morning", 1, "TG_01_06_260", "order_daypart"),
]
DICT_SCHEMA = "tag_rule int, tag_id int, tag_level int, tag_name string, tag_level_second int, tag_id_string string, tag_name_cn string"
ORDER_SCHEMA = "order_sk bigint, order_id string, user_id string, final_total_amount double, finish_time string, finish_time_hour int"


def _orders(spark):
    rows = [
        (1, "o1", "a", 1500.0, "2020-05-20", 8), (2, "o2", "a", 500.0, "2020-05-27", 11),
        (3, "o3", "b", 50.0, "2020-05-30", 0),
        (4, "o4", "c", 10.0, "2020-05-01", 12), (5, "o5", "c", 10.0, "2020-05-10", 23),
    ]
    rows += [(100 + i, f"d{i}", "d", 100.0, "2020-05-29", 7) for i in range(100)]
    rows += [(2, "o2", "a", 500.0, "2020-05-27", 11)]  # a repeated delivery of one order
    rows += [(900, "bad", "e", 1.0, "2020-02-30", 9), (901, "bad2", "e", 1.0, "20200412", 9)]  # unparsable dates
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_rfm_worked_case(spark):
    scored = R.rfm_scores(R.rfm_metrics(O.valid_orders(_orders(spark)), "2020-05-30"))
    got = {r.user_id: (r.r, r.f, float(r.m), r.r_score, r.f_score, r.m_score, r.total) for r in scored.collect()}
    assert got["a"] == (3, 2, 2000.0, 5, 1, 2, 3.5)
    assert got["b"] == (0, 1, 50.0, None, 1, 1, None)
    assert got["c"] == (20, 2, 20.0, 1, 1, 1, 1.0)
    assert got["d"] == (1, 100, 10000.0, 5, 5, 5, 5.0)
    assert "e" not in got
    tags = {r.user_id: r.tag_value for r in R.rfm_tags(scored, spark.createDataFrame(DICT_ROWS, DICT_SCHEMA)).collect()}
    assert tags == {"a": "general_value", "c": "general_value", "d": "key_retain"}


def test_loyalty_and_daypart_worked_case(spark):
    d = spark.createDataFrame(DICT_ROWS, DICT_SCHEMA)
    summary = O.user_order_summary(O.valid_orders(_orders(spark)), "2020-05-30")
    loyalty = {r.user_id: r.tag_value for r in O.loyalty_tags(summary, d).collect()}
    assert loyalty == {"a": "repeat", "b": "churned", "c": "churned", "d": "churned"}
    parts = sorted((r.user_id, r.tag_value) for r in O.daypart_tags(O.daypart_counts_of(summary), d).collect())
    assert parts == [("a", "forenoon"), ("c", "undetermined"), ("d", "early_morning")]


def test_spending_band_edges(spark):
    d = spark.createDataFrame(DICT_ROWS, DICT_SCHEMA)
    money = spark.createDataFrame(
        [("w", "99.99"), ("x", "100"), ("y", "399.99"), ("z", "400"), ("n", None)], "user_id string, m string"
    ).withColumn("m", F.col("m").cast("decimal(18,2)"))
    got = {r.user_id: r.tag_value for r in S.spending_tags(money, d).collect()}
    assert got == {"w": "low", "x": "normal", "y": "normal", "z": "high"}


def test_behaviour_weight_worked_case(spark):
    dim = spark.createDataFrame(
        [(1, "view", 2.0, 61), (2, "cart", 4.0, 62), (3, "uncart", -3.0, 63), (4, "order", 6.0, 64), (5, "follow", 5.0, 65), (6, "click", 1.0, 66)],
        "action_id int, action_name string, action_weight double, action_tag_id int",
    )
    counts = spark.createDataFrame(
        [
            ("u1", "i1", {"1": "3", "4": "1"}), ("u1", "i2", {"6": "2"}),
            ("u2", "i1", {"1": "1", "3": "1", "6": "2"}),
            ("u1", "i2", {"6": "2"}),  # repeated row counts once
            ("u3", "i9", {"1": "abc"}), ("u3", "i8", None), ("u3", "i7", {"1": " 3"}), ("u3", "i6", {"1": "-2"}),
        ],
        "user_id string, item_id string, tags map<string,string>",
    )
    weights = {(r.user_id, r.item_id, r.action_id): r for r in W.tag_weights(W.usable_counts(counts, dim), dim).collect()}
    expect = {
        ("u1", "i1", 1): (3, 0.75, 0.916291, 1.236992), ("u1", "i1", 4): (1, 0.25, 2.302585, 1.036163),
        ("u1", "i2", 6): (2, 1.0, 0.916291, 0.549774), ("u2", "i1", 1): (1, 0.25, 0.916291, 0.137444),
        ("u2", "i1", 3): (1, 0.25, 2.302585, -0.518082), ("u2", "i1", 6): (2, 0.5, 0.916291, 0.274887),
    }
    assert set(weights) == set(expect)
    for key, (n, tf, idf, w) in expect.items():
        r = weights[key]
        assert r.n == n and math.isclose(r.tf, tf) and math.isclose(r.idf, idf, abs_tol=1e-6)
        assert math.isclose(r.tag_weight, w, abs_tol=1e-6)
    assert W.rejected_counts(counts).count() == 4


def test_decay_worked_case(spark):
    df = spark.createDataFrame([(dt.date(2020, 5, 22),), (dt.date(2020, 4, 20),)], "d date")
    got = [r.f for r in df.select(W.decay_factor("d", "2020-05-30").alias("f")).collect()]
    assert math.isclose(got[0], 0.367879, abs_tol=1e-6) and math.isclose(got[1], 0.006738, abs_tol=1e-6)


def _terms(spark):
    rows = [("u1", "job", "job:service"), ("u1", "rank", "rank:owner"), ("u2", "job", "job:service"), ("u3", "rank", "rank:owner")]
    return spark.createDataFrame(rows, "user_id string, tag_family string, term string")


def users(df):
    return sorted(r.user_id for r in df.collect())


def test_rollup_of_odd_rows(spark):
    at = dt.datetime(2020, 5, 2)
    rows = [
        ("u", "a", "1969-12-31 23:59:59", 1, 7, 3, at), ("u", "a", "1969-12-31 23:59:59", 1, 7, 3, at),
        ("u", "b", "2020-05-01 00:00:00", 1, 7, None, at), ("u", "b", "2020-05-01 00:00:00", 1, 7, None, at),
        ("u", "b", "2020-05-01 00:00:00", 1, 7, 3, at), ("u", "b", "2020-05-01 00:00:01", 1, 7, 3, at),
        ("u", None, "2020-05-01 23:59:59", 1, 7, 3, None), ("", "a", "0001-01-01 00:00:00", 2, None, 3, at),
        (None, "a", "2020-05-01 00:00:00", 1, 7, 3, at), ("u", "a", "2020-02-30 00:00:00", 1, 7, 3, at),
        ("u", "a", "2020-05-01 00:00:00\n", 1, 7, 3, at), ("u", "a", None, 1, 7, 3, at), ("u", "a", "2020-05-01 00:00:00", 9, 7, 3, at),
    ]
    actions, dim = spark.createDataFrame(rows, schemas.USER_ACTIONS), spark.createDataFrame([(1,), (2,)], "action_id int")
    counts = W.action_count_rollup(W.valid_actions(actions, dim))
    assert {tuple(r) for r in counts.collect()} == {
        ("u", "a", 1, 1, dt.date(1969, 12, 31)), ("u", "b", 1, 3, dt.date(2020, 5, 1)),
        ("u", None, 1, 1, dt.date(2020, 5, 1)), ("", "a", 2, 1, dt.date(1, 1, 1)),
    }
    assert W.action_count_rollup(W.valid_actions(actions.limit(0), dim)).isEmpty()
    # rows are compared, and so shuffled, without the text of their time
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", counts._jdf.queryExecution().executedPlan().toString())
    assert keys and not re.search(r"\btime#", " ".join(keys))


def test_audience_worked_case(spark):
    terms = _terms(spark)
    assert users(A.with_all(terms, [" JOB:Service ", "rank:owner", "rank:owner"])) == ["u1"]
    assert users(A.with_any(terms, ["job:service", "rank:owner"])) == ["u1", "u2", "u3"]
    assert users(A.compare(terms, ">", "job:service")) == ["u1", "u3"]
    assert users(A.with_tag(terms, "  Job:Service")) == ["u1", "u2"]
    assert users(A.in_range(terms, "job:a", "job:z", family="job")) == ["u1", "u2"]


def test_audience_definitions_parse(spark):
    crowds = spark.createDataFrame(
        [(1, " JOB:Service | rank : owner |"), (2, ""), (3, None), (4, "job"), (5, "job:|rank:owner"), (6, ":x")],
        "crowd_id int, tags string",
    )
    got = {r.crowd_id: (r.rejected, sorted(r.terms) if r.terms else None) for r in A.parse_definitions(crowds).collect()}
    assert got[1] == (False, ["job:service", "rank:owner"])
    assert all(got[i][0] for i in (2, 3, 4, 5, 6))
    members = A.build_members(_terms(spark), A.parse_definitions(crowds))
    assert [(r.crowd_id, r.user_id) for r in members.collect()] == [(1, "u1")]


def test_overlap_law(spark):
    members = spark.createDataFrame(
        [(1, "u1"), (1, "u2"), (2, "u2"), (2, "u3"), (3, "u9"), (1, "u1")], "crowd_id int, user_id string"
    )
    rows = {(r.crowd_a, r.crowd_b): r for r in A.overlap_matrix(members).collect()}
    assert set(rows) == {(1, 2), (1, 3), (2, 3)}
    assert (rows[(1, 2)].both_size, rows[(1, 2)].either_size, rows[(1, 2)].jaccard) == (1, 3, 1 / 3)
    assert (rows[(1, 3)].both_size, rows[(1, 3)].either_size) == (0, 3)


def test_tokenizer(spark):
    df = spark.createDataFrame(
        [("好的ok，很好!",), ("Works PERFECTLY",), (None,), ("   ",), ("a 我",), ("物流很快",)], "content string"
    )
    got = [r.t for r in df.select(tokenize("content").alias("t")).collect()]
    assert got == [["好的", "ok", "很好"], ["works", "perfectly"], [], [], [], ["物流", "流很", "很快"]]
    col = [r.t for r in df.select(tokenize(F.col("content"), ["ok"]).alias("t")).collect()]
    assert col[0] == ["好的", "很好"]


def test_strict_dates_and_times(spark):
    df = spark.createDataFrame(
        [("2020-02-29", "2020-01-01 23:59:59"), ("2020-02-30", "2020-01-01 24:00:00"), ("2020-5-1", "2020/01/01 10:00:00"),
         ("0000-01-01", "0000-00-00 00:00:00"), ("", None)],
        "d string, t string",
    )
    got = [(r.d, r.t) for r in df.select(strict_date("d").alias("d"), strict_timestamp("t").alias("t")).collect()]
    assert got[0] == (dt.date(2020, 2, 29), dt.datetime(2020, 1, 1, 23, 59, 59))
    assert all(g == (None, None) for g in got[1:])


def test_keyed_split_matches_md5(spark):
    keys = ["6203000000000000017", "x", "用户"]
    got = {r.k: r.s for r in spark.createDataFrame([(k,) for k in keys], "k string").select("k", split_label(F.col("k")).alias("s")).collect()}
    for k in keys:
        bucket = int(hashlib.md5(f"11:{k}".encode()).hexdigest()[:8], 16) % 100
        assert got[k] == ("test" if bucket < 20 else "train")


def test_salted_top_n_equals_plain(spark):
    rows = [("hot", f"i{i:04d}", float(i % 37)) for i in range(3000)] + [("cold", "a", 1.0), ("cold", "b", 1.0)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, preference double")
    order = [F.col("preference").desc(), F.col("item_id").asc()]
    salted = top_n_per_group(df, ["user_id"], order, 3, salt_col="item_id", salt_buckets=16)
    plain = top_n_per_group(df, ["user_id"], order, 3)
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert [r.item_id for r in salted.where("user_id = 'cold'").orderBy("rank").collect()] == ["a", "b"]
