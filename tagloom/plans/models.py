"""Model jobs: keyed split, gender prediction, purchase propensity (boosted trees, factorization machine)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.split import split_label
from tagloom.operators import gender as G
from tagloom.operators import propensity as PP
from tagloom.operators.reviews import split_report
from tagloom.plans.common import Tables
from tagloom.session import new_run_dir
from tagloom.sources import store
from tagloom.sources.tag_table import read_tag_table, write_tag_families

# Boosting rounds of the reference settings; early stopping on the
# validation slice usually ends the fit far sooner.
PROPENSITY_ROUNDS = 300


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every user: a repeatable 80/20 split keyed on the user id."""
    users = Tables(spark, data_dir).shop_users.select("user_id").distinct()
    return users.select("user_id", split_label(F.col("user_id")).alias("split"))


def gender_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user purchase features for gender prediction."""
    t = Tables(spark, data_dir)
    return G.purchase_features(t.shop_users, t.order_lines)


def gender_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn gender from purchases of users with known gender and tag every user with features.

    Stores the fitted pipeline (feature encoding and model), a held-out
    accuracy report, and the gender tags (replacing only that family).
    """
    out_dir = out_dir or new_run_dir(spark, "gender")
    t = Tables(spark, data_dir)
    features = store.checkpointed(G.purchase_features(t.shop_users, t.order_lines))
    model = G.train_gender(features)
    model.write().overwrite().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    report = split_report(model.transform(G.training_rows(features)))
    report.write.mode("overwrite").json(f"{out_dir}/report")
    write_tag_families(G.gender_tags(model, features, t.tag_dict), f"{out_dir}/tags", ["gender"])
    return read_tag_table(spark, f"{out_dir}/tags", ["gender"])


def propensity_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions joined to user and goods attributes with a purchase label."""
    t = Tables(spark, data_dir)
    return PP.training_table(t.user_actions, t.shop_users, t.goods)


def training_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity training rows, and those with no missing feature or label."""
    return PP.null_audit(propensity_training_rows(spark, data_dir))


def train_and_store_propensity(rows: DataFrame, out_dir: str, rounds: int = PROPENSITY_ROUNDS) -> PipelineModel:
    """Fit the boosted trees to stored training rows; keeps the model, the row counts and the held-out AUC."""
    spark = rows.sparkSession
    PP.null_audit(rows).write.mode("overwrite").json(f"{out_dir}/row_counts")
    prepared = store.stored(PP.prepare(rows), "propensity_combinations")
    model = PP.train_propensity(prepared, max_iter=rounds)
    model.write().overwrite().save(f"{out_dir}/model")
    auc = PP.roc_auc(model.transform(prepared.where(F.col("is_test"))))
    spark.createDataFrame([(float(auc),)], "test_auc double").write.mode("overwrite").json(f"{out_dir}/auc")
    return model


def propensity_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rounds: int = PROPENSITY_ROUNDS) -> DataFrame:
    """Train the boosted-tree purchase-propensity model and rank its eight features by gain."""
    out_dir = out_dir or new_run_dir(spark, "propensity")
    rows = store.stored(propensity_training_rows(spark, data_dir), "propensity_rows")
    model = train_and_store_propensity(rows, out_dir, rounds)
    return PP.feature_ranking(model, spark)


def propensity_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Purchase probability of every (user, item) pair from the stored model (trained first if absent)."""
    rows = store.stored(propensity_training_rows(spark, data_dir), "propensity_rows")
    if model_dir is None:
        model_dir = new_run_dir(spark, "propensity")
        train_and_store_propensity(rows, model_dir)
    model = PipelineModel.load(f"{model_dir}/model")
    return PP.purchase_probability(model, rows)


def fm_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the factorization machine on ±1 purchase labels and report held-out accuracy.

    The held-out area under the ROC curve is stored beside the model.
    """
    out_dir = out_dir or new_run_dir(spark, "fm")
    rows = store.stored(PP.fm_rows(propensity_training_rows(spark, data_dir)), "fm_combinations")
    model = PP.train_fm(rows)
    model.save(spark, f"{out_dir}/model")
    predicted = model.transform(rows)
    auc = PP.roc_auc(predicted.where("is_test"), "label")
    spark.createDataFrame([(float(auc),)], "test_auc double").write.mode("overwrite").json(f"{out_dir}/auc")
    return PP.fm_report(predicted)
