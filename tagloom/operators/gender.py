"""Gender prediction from purchase behaviour: per-user features and a naive Bayes model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.bands import lower_bound_bands
from tagloom.functions.split import is_test
from tagloom.operators.tagging import tag_by_rule

MONEY = "decimal(18,2)"
# Bins of the user's total spend and line count: (lower bound, bin).
AMOUNT_BINS = ((None, 0), (100, 1), (200, 2), (500, 3), (1000, 4), (2000, 5), (5000, 6))
ORDER_BINS = ((None, 0), (10, 1), (20, 2), (30, 3), (40, 4))
FEATURES = ["amount_bin", "order_bin", "category_index"]
SMOOTHING = 1.0


def purchase_totals(lines: DataFrame) -> DataFrame:
    """Per user over distinct lines: exact spend, line count, and the top category with its lines.

    Lines are grouped by user and category, and these few rows are folded per user, so neither a
    heavy buyer nor a window gathers lines. Ties go to the smallest category id. Users whose lines all
    lack a category are left out.
    """
    per_category = lines.distinct().groupBy("user_id", "category_id").agg(
        F.sum(F.col("price").cast(MONEY)).alias("spent"), F.count(F.lit(1)).alias("n")
    )
    known = F.when(F.col("category_id").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("category_id")))
    return (
        per_category.groupBy("user_id")
        .agg(F.sum("spent").cast(MONEY).alias("total_amount"), F.sum("n").alias("total_order"), F.min(known).alias("top"))
        .where("top IS NOT NULL")
        .select("user_id", "total_amount", "total_order", F.col("top.category_id").alias("top_category"), (-F.col("top.neg_n")).alias("top_category_count"))
    )


def purchase_features(users: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per user-dimension row with purchase lines: totals, bins and indexed top category.

    ``category_index`` numbers top categories from 0 by how many rows have
    them, most first, ties by category id; the ranking runs over the distinct
    categories only.
    """
    feats = users.select("user_sk", "user_id", "gender").join(purchase_totals(lines), "user_id")
    freq = feats.groupBy("top_category").agg(F.count(F.lit(1)).alias("_rows"))
    index = freq.select(
        "top_category",
        (F.row_number().over(Window.orderBy(F.col("_rows").desc(), F.col("top_category").asc())) - 1).cast("int").alias("category_index"),
    )
    return feats.join(index, "top_category").select(
        "user_sk", "user_id", "gender", "total_amount", "total_order", "top_category", "top_category_count",
        lower_bound_bands(F.col("total_amount"), AMOUNT_BINS).cast("int").alias("amount_bin"),
        lower_bound_bands(F.col("total_order"), ORDER_BINS).cast("int").alias("order_bin"),
        "category_index",
    )


def gender_pipeline(smoothing: float = SMOOTHING) -> Pipeline:
    """One-hot bins and category index, then multinomial naive Bayes."""
    encoded = [f"{c}_vec" for c in FEATURES]
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=FEATURES, outputCols=encoded, handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def with_amount_bin(features: DataFrame) -> DataFrame:
    """Users whose lines all lack a price form an amount bin of their own."""
    return features.withColumn("amount_bin", F.coalesce("amount_bin", F.lit(len(AMOUNT_BINS))))


def training_rows(features: DataFrame) -> DataFrame:
    """Users with known gender (0 or 1), with the keyed held-out flag on user id."""
    return (
        with_amount_bin(features.where(F.col("gender").isin(0, 1)))
        .withColumn("label", F.col("gender").cast("double"))
        .withColumn("is_test", is_test(F.col("user_id")))
    )


def train_gender(features: DataFrame, smoothing: float = SMOOTHING) -> PipelineModel:
    return gender_pipeline(smoothing).fit(training_rows(features).where(~F.col("is_test")))


def gender_tags(model: PipelineModel, features: DataFrame, tag_dict: DataFrame) -> DataFrame:
    """Predicted gender of every user id with features (one prediction per user id)."""
    one_per_user = with_amount_bin(features).dropDuplicates(["user_id"])
    coded = model.transform(one_per_user).select("user_id", F.col("prediction").cast("int").alias("tag_rule"))
    return tag_by_rule(coded, tag_dict, "gender")
