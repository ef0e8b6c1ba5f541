"""Small operators: upserts, warehouse tables, feature preparation and count-map casting.

Every row here is made up for the tests.
"""

import pytest
from pyspark.ml.linalg import DenseVector

from tagloom.operators import features as FE
from tagloom.operators.weights import cast_count_map
from tagloom.sources import warehouse as WH


def test_upsert_replaces_by_key_and_refuses_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in WH.upsert(target, updates, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    again = WH.upsert(WH.upsert(target, updates, ["k"]), updates, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    repeated = spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string")
    with pytest.raises(Exception):
        WH.upsert(target, repeated, ["k"]).collect()


def test_warehouse_overwrite_and_read(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    WH.overwrite_table(df, "tagloom_test_tbl")
    WH.overwrite_table(df.where("k = 1"), "tagloom_test_tbl")
    assert [tuple(r) for r in WH.read_warehouse_table(spark, "tagloom_test_tbl", ["v"]).collect()] == [("a",)]
    assert WH.read_sql(spark, "SELECT count(*) AS n FROM tagloom_test_tbl").first().n == 1
    spark.sql("DROP TABLE tagloom_test_tbl")


def test_feature_helpers(spark):
    df = spark.createDataFrame([(1.0, 150.0, "x"), (2.0, None, "y"), (3.0, 5000.0, "x"), (4.0, 99.0, None)], "a double, amount double, cat string")
    binned = FE.bucketize(df, {"amount": [float("-inf"), 100, 200, 500, 1000, 2000, 5000, float("inf")]})
    assert [r.amount_bin for r in binned.orderBy("a").collect()] == [1, None, 6, 0]
    indexed = FE.index_strings(df, "cat")
    assert {r.cat: r.cat_index for r in indexed.collect()} == {"x": 0, "y": 1}
    dense = FE.assemble(df.select("a"), ["a"], dense=True).first().features
    assert isinstance(dense, DenseVector) and list(dense) == [1.0]
    scaled = FE.scale(FE.assemble(df.select("a"), ["a"])).orderBy("a").collect()
    assert abs(scaled[0].scaled[0] - 1.0 / 1.2909944487358056) < 1e-9


def test_cast_count_map(spark):
    df = spark.createDataFrame([({"1": "3", "6": "2"},)], "tags map<string,string>")
    assert cast_count_map(df).first().tags == {1: 3, 6: 2}
    with pytest.raises(Exception):
        cast_count_map(spark.createDataFrame([({"1": "abc"},)], "tags map<string,string>")).collect()


def test_stop_words_from_list_and_file(spark, tmp_path):
    from tagloom.operators.reviews import remove_stop_words

    df = spark.createDataFrame([(["很好", "the", "ok", "the"],)], "tokens array<string>")
    assert remove_stop_words(df, ["the"]).first().tokens == ["很好", "ok"]
    path = tmp_path / "stop.txt"
    path.write_text("ok\n\n  很好 \n", encoding="utf-8")
    assert remove_stop_words(df, str(path)).first().tokens == ["the", "the"]


def test_train_test_keyed_and_random(spark):
    df = spark.createDataFrame([(f"u{i}",) for i in range(2000)], "user_id string")
    train, test = FE.train_test(df, key="user_id")
    assert train.count() + test.count() == 2000 and 300 < test.count() < 500
    again_train, again_test = FE.train_test(df.repartition(7), key="user_id")
    assert sorted(r.user_id for r in test.collect()) == sorted(r.user_id for r in again_test.collect())
    a, b = FE.train_test(df)
    assert a.count() + b.count() == 2000
