"""Jobs whose output is not fixed row by row, checked by their laws: held-out accuracy above the
majority class, reload equality, k-means assignments, quantile rank error, estimate bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tagloom.operators import factorization, propensity
from tagloom.operators.reviews import train_sentiment
from tagloom.operators.tagging import name_coded_tags
from tagloom.plans import audiences, customer_value, models, segments, text
from tests import compare as C


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sentiment_beats_majority_and_reloads(spark, mid, scratch):
    report = text.sentiment_model_training(spark, mid, scratch).first()
    assert report.test_accuracy > report.majority_share
    assert report.train_rows > report.test_rows > 0
    model = PipelineModel.load(f"{scratch}/model")
    tags = text.sentiment_tagging(spark, mid, scratch)
    reviews = spark.read.parquet(f"{mid}/goods_reviews.parquet")
    scored_pairs = reviews.where(F.trim("content") != "").select("user_id", "item_id").distinct().count()
    assert tags.select("user_id", "item_id").distinct().count() == scored_pairs
    first = model.transform(reviews.where(F.trim("content") != "").limit(50)).select("prediction").collect()
    again = PipelineModel.load(f"{scratch}/model").transform(reviews.where(F.trim("content") != "").limit(50)).select("prediction").collect()
    assert first == again


def test_stored_sentiment_model_drops_its_stop_words(spark):
    # Reviews made up for the test.
    rows = [(f"u{i}", "1", f"{word} parcel number{i}", label) for i in range(20) for word, label in (("good", 1.0), ("bad", 0.0))]
    labelled = spark.createDataFrame(rows, "user_id string, item_id string, content string, label double").withColumn("is_test", F.lit(False))
    model = train_sentiment(labelled, stop_words=["parcel"])
    tokens = [r.tokens for r in model.transform(labelled).select("tokens").collect()]
    assert all("parcel" not in t and len(t) == 2 for t in tokens)


def test_gender_prediction_beats_majority(spark, mid, scratch):
    tags = models.gender_prediction(spark, mid, scratch)
    report = spark.read.json(f"{scratch}/report").first()
    assert report.test_accuracy > report.majority_share
    assert tags.count() == models.gender_feature_table(spark, mid).select("user_id").distinct().count()


def test_propensity_training_and_scoring(spark, mid, scratch):
    ranking = models.propensity_training(spark, mid, scratch).collect()
    assert sorted(r.feature for r in ranking) == sorted(["gender", "age", "user_lv_cd", "a1", "a2", "a3", "cate", "brand"])
    assert all(r.importance >= 0 for r in ranking) and math.isclose(sum(r.importance for r in ranking), 1.0, abs_tol=1e-9)
    assert [r.rank for r in sorted(ranking, key=lambda r: (-r.importance, r.feature))] == list(range(1, 9))
    assert spark.read.json(f"{scratch}/auc").first().test_auc > 0.55
    scores = models.propensity_scoring(spark, mid, scratch)
    labels = models.propensity_training_rows(spark, mid).groupBy("user_id", "item_id").agg(F.max("label").alias("bought"))
    joined = scores.join(labels, ["user_id", "item_id"])
    stats = {r.bought: r.p for r in joined.groupBy("bought").agg(F.avg("probability").alias("p")).collect()}
    assert stats[1] > stats[0]
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    again = models.propensity_scoring(spark, mid, scratch)
    assert C.rows_of_spark(scores) == C.rows_of_spark(again)


def propensity_rows(spark, copies):
    # Rows made up for the test: two combinations of features, the second one incomplete in one more row.
    rows = [("u1", "i1", 1, 0, 30, 2, 1, 1, 1, 3, 7, 1)] * copies + [("u1", "i2", 4, 1, 40, 2, 1, 1, 1, 3, 7, 0)] + [("u1", "i3", 4, None, 40, 2, 1, 1, 1, 3, 7, 0)]
    return spark.createDataFrame(
        rows, "user_id string, item_id string, action_type int, gender int, age int, user_lv_cd int, a1 int, a2 int, a3 int, cate int, brand int, label int"
    )


def test_propensity_trains_on_weighted_combinations(spark):
    found = propensity.prepare(propensity_rows(spark, 250)).collect()
    assert sorted((r.gender, r.label_d) for r in found) == [(0, 1.0)] * 3 + [(1, 0.0)]
    assert sum(r.weight for r in found if r.gender == 0) == pytest.approx(250)
    assert [r.weight for r in found if r.gender == 1] == [1.0]


def test_each_combination_is_scored_once(spark):
    class Model:
        def transform(self, rows):
            self.scored = rows.count()
            return rows.withColumn("probability", array_to_vector(F.array(F.lit(0.5), F.col("age") / 100)))

    model = Model()
    got = propensity.purchase_probability(model, propensity_rows(spark, 20)).collect()
    assert sorted(map(tuple, got)) == [("u1", "i1", 0.3), ("u1", "i2", 0.4)]
    assert model.scored == 2


def test_fm_reads_each_combination_once(spark):
    once = propensity.fm_rows(propensity_rows(spark, 1)).collect()
    often = propensity.fm_rows(propensity_rows(spark, 20))
    assert often.count() == len(once)
    assert often.agg(F.sum("weight")).first()[0] == 21  # one row is incomplete


def test_fm_weight_stands_for_equal_rows(spark, scratch):
    rows = [([0, 2], 1, 3), ([1, 2], 0, 2), ([1, 3], 1, 1), ([0, 3], 0, 4)]
    schema = "places array<int>, label int, weight long"
    weighted = spark.createDataFrame(rows, schema)
    repeated = spark.createDataFrame([(p, y, 1) for p, y, n in rows for _ in range(n)], schema)
    settings = dict(n_places=4, factors=2, iterations=30, step=0.1, init_std=0.1, seed=1)
    a, b = (factorization.train(x, **settings) for x in (weighted, repeated))
    assert np.allclose(a.parameters, b.parameters) and math.isclose(a.intercept, b.intercept, abs_tol=1e-9)
    assert [r.prediction for r in a.transform(weighted).orderBy("weight").collect()] == [1, 0, 1, 0]
    a.save(spark, f"{scratch}/fm")
    assert np.array_equal(factorization.FactorizationMachine.load(spark, f"{scratch}/fm").parameters, a.parameters)


def test_fm_ranks_unseen_users(spark, mid, scratch):
    report = models.fm_training(spark, mid, scratch).first()
    assert spark.read.json(f"{scratch}/auc").first().test_auc > 0.58
    assert report.test_rows > 0 and report.test_accuracy >= 0.9 * report.majority_share


def test_kmeans_segments_laws(spark, mid):
    seg = segments.rfm_kmeans_segments(spark, mid)
    rfm = customer_value.rfm_scorecard(spark, mid).where(F.col("m").isNotNull())
    rows = seg.join(rfm, "user_id").select("cluster", "r", "f", "m").collect()
    assert seg.count() == seg.select("user_id").distinct().count() == rfm.count()
    pts = np.array([[r.r, r.f, float(r.m)] for r in rows], dtype=float)
    pts = pts / pts.std(axis=0, ddof=1)
    labels = np.array([r.cluster for r in rows])
    assert len(set(labels)) == 4
    means = np.array([pts[labels == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.99


def test_elbow_curve_laws(spark, mid):
    curve = sorted(segments.rfm_elbow_curve(spark, mid).collect())
    assert [r.k for r in curve] == list(range(2, 12))
    rfm = customer_value.rfm_scorecard(spark, mid).where(F.col("m").isNotNull()).select("r", "f", "m").collect()
    pts = np.array([[r.r, r.f, float(r.m)] for r in rfm], dtype=float)
    pts = pts / pts.std(axis=0, ddof=1)
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    assert all(0 <= r.sse <= total + 1e-6 for r in curve)


def test_rfm_quantiles_rank_error(spark, mid):
    rfm = customer_value.rfm_scorecard(spark, mid).collect()
    for row in customer_value.rfm_band_quantiles(spark, mid).collect():
        values = [float(getattr(r, row.metric)) for r in rfm if getattr(r, row.metric) is not None]
        n = len(values)
        assert row.value in values
        assert sum(v < row.value for v in values) <= (row.q + 0.01) * n
        assert sum(v <= row.value for v in values) >= (row.q - 0.01) * n


def test_approx_sizes_within_five_percent(spark, mid):
    exact = {r.crowd_id: r.size for r in audiences.audience_sizes(spark, mid).collect()}
    approx = {r.crowd_id: r.size_estimate for r in audiences.approx_audience_sizes(spark, mid).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert (approx[k] == 0) == (n == 0)
        assert abs(approx[k] - n) <= 0.05 * n


def test_hashed_tf_counts_every_token(spark, mid):
    tokens = {(r.user_id, r.item_id, r.content): len(r.tokens) for r in text.review_tokens(spark, mid).collect()}
    cells = text.review_hashed_tf(spark, mid)
    sums = {(r.user_id, r.item_id, r.content): r.s for r in cells.groupBy("user_id", "item_id", "content").agg(F.sum("term_count").alias("s")).collect()}
    assert all(sums.get(k, 0) == v for k, v in tokens.items())
    assert cells.where((F.col("bucket") < 0) | (F.col("bucket") >= 200)).count() == 0
    tfidf = text.review_tfidf_job(spark, mid)
    assert tfidf.where(F.col("tfidf") < 0).count() == 0 and tfidf.count() > 0


def test_review_tokens_ignore_case_and_spacing(spark):
    # made-up review rows
    df = spark.createDataFrame([("u", "i", "Great ＯＫ 很好"), ("u", "i", "  great,ｏｋ，很好 ")], "user_id string, item_id string, content string")
    from tagloom.functions.text import tokenize

    got = [r.t for r in df.select(tokenize("content").alias("t")).collect()]
    assert got[0] == got[1] == ["great", "ｏｋ", "很好"]


def test_literal_and_coded_tags_share_one_join(spark):
    # made-up coded tag rows and dictionary
    coded = spark.createDataFrame(
        [("u", "rfm", 1, None), ("u", "rfm", 9, None), ("u", "recency", None, "over_30d")],
        "user_id string, tag_family string, tag_rule int, literal string",
    )
    dictionary = spark.createDataFrame([(1, 1, 2, "key_value", 1, "x", "rfm")], "tag_rule int, tag_id int, tag_level int, tag_name string, tag_level_second int, tag_id_string string, tag_name_cn string")
    assert sorted(tuple(r) for r in name_coded_tags(coded, dictionary).collect()) == [("u", "recency", "over_30d"), ("u", "rfm", "key_value")]
