"""Purchase propensity: training table, completeness audit, boosted trees and a factorization machine."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.split import is_test, split_bucket
from tagloom.operators.factorization import FactorizationMachine, places, train

FEATURES = ["gender", "age", "user_lv_cd", "a1", "a2", "a3", "cate", "brand"]
PURCHASE = 4
MOST_COPIES = 100  # rows that one weighted training row may stand for
ROW_COLUMNS = [
    "user_id", "item_id", "action_type", "gender", "age", "user_lv_cd", "item_sk", "a1", "a2", "a3", "cate", "brand", "label",
]


def training_table(actions: DataFrame, users: DataFrame, goods: DataFrame) -> DataFrame:
    """Distinct actions left-joined to users (by id) and goods (by item, category and brand).

    Missing goods attributes and ``item_sk`` become 0; label is 1 for a
    purchase action. Users join by key (adaptive execution splits a hot user's rows).
    """
    acts = actions.select("user_id", "item_id", "time", "action_type", "cate", "brand", "arrived_at").distinct()
    u = users.select("user_id", "gender", "age", "user_lv_cd")
    g = goods.select(
        F.col("item_id").alias("_g_item"), F.col("cate").alias("_g_cate"), F.col("brand").alias("_g_brand"),
        "item_sk", "a1", "a2", "a3",
    )
    joined = acts.join(u, "user_id", "left").join(
        g,
        (F.col("item_id") == F.col("_g_item")) & (F.col("cate") == F.col("_g_cate")) & (F.col("brand") == F.col("_g_brand")),
        "left",
    )
    return joined.select(
        "user_id", "item_id", "action_type", "gender", "age", "user_lv_cd",
        zero("item_sk", "bigint"), zero("a1", "int"), zero("a2", "int"), zero("a3", "int"),
        "cate", "brand",
        F.when(F.col("action_type") == PURCHASE, 1).otherwise(0).cast("int").alias("label"),
    )


def zero(c: str, t: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)


def _complete(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def null_audit(rows: DataFrame) -> DataFrame:
    """Rows, and rows with no NULL or NaN among the features and the label."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(_complete(FEATURES + ["label"])).alias("complete_rows"),
    )


def complete_rows(rows: DataFrame) -> DataFrame:
    return rows.where(_complete(FEATURES))


def with_splits(rows: DataFrame, validation_percent: int = 10) -> DataFrame:
    """Keyed held-out test users, and a keyed validation slice of the training users."""
    return rows.withColumns(
        {
            "is_test": is_test(F.col("user_id")),
            "is_validation": split_bucket(F.col("user_id"), seed=2020) < validation_percent,
        }
    )


def propensity_pipeline(max_iter: int = 300, step: float = 0.023, depth: int = 5, sampling: float = 0.85,
                        seed: int = 2020, max_bins: int = 64) -> Pipeline:
    """Boosted trees with logistic loss and early stopping on the validation slice."""
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label_d", maxIter=max_iter, stepSize=step, maxDepth=depth,
        subsamplingRate=sampling, featureSubsetStrategy=str(sampling), seed=seed, lossType="logistic",
        validationIndicatorCol="is_validation", validationTol=0.0, maxBins=max_bins, weightCol="weight",
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), gbt])


def prepare(rows: DataFrame) -> DataFrame:
    """Distinct combinations of features, label and split among the complete rows, with ``weight`` for their number.

    The features are codes, so a growing log repeats combinations far more often than it adds new ones, and
    every boosting round reads each only once. One with over ``MOST_COPIES`` copies comes as several rows,
    so that row sampling never leaves out a large share of the log at once.
    """
    kinds = with_splits(complete_rows(rows)).groupBy(*FEATURES, "label", "is_test", "is_validation").agg(F.count(F.lit(1)).alias("copies"))
    parts = F.ceil(F.col("copies") / MOST_COPIES).cast("int")
    return kinds.select(
        *FEATURES, F.col("label").cast("double").alias("label_d"), "is_test", "is_validation",
        F.explode(F.array_repeat(F.col("copies") / parts, parts)).alias("weight"),
    )


def train_propensity(prepared: DataFrame, **params) -> PipelineModel:
    return propensity_pipeline(**params).fit(prepared.where(~F.col("is_test")))


def roc_auc(predictions: DataFrame, label: str = "label_d", weight: str = "weight") -> float:
    return BinaryClassificationEvaluator(
        labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0, weightCol=weight,
    ).evaluate(predictions)


def feature_ranking(model: PipelineModel, spark) -> DataFrame:
    """Features by importance (normalised gain), highest first, ties by name."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(FEATURES, importances), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(name, float(v), i + 1) for i, (name, v) in enumerate(rows)], "feature string, importance double, rank int"
    )


def purchase_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Largest predicted purchase probability per (user, item) over complete rows.

    Rows with the same features have the same probability, so the model scores each combination once.
    """
    found = complete_rows(rows).select("user_id", "item_id", *FEATURES)
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(found.select(*FEATURES).distinct()).select(*FEATURES, p.alias("probability"))
    return found.join(scored, FEATURES).groupBy("user_id", "item_id").agg(F.max("probability").alias("probability"))


FM_WIDTH = 1024  # places for the values of one feature


def fm_rows(rows: DataFrame) -> DataFrame:
    """``places, label, is_test, weight``: distinct combinations among the complete rows, and the number of each.

    The features are codes, so a growing log repeats combinations far more often than it adds new ones.
    """
    kinds = complete_rows(rows).groupBy(*FEATURES, "label", is_test(F.col("user_id")).alias("is_test")).agg(F.count(F.lit(1)).alias("weight"))
    return kinds.select(places(FEATURES, FM_WIDTH).alias("places"), "label", "is_test", "weight")


def train_fm(prepared: DataFrame, factors: int = 5, iterations: int = 20, step: float = 0.03, init_std: float = 0.01,
             seed: int = 11) -> FactorizationMachine:
    """Second-order factorization machine over categories.

    Every feature is a code, not an amount, so each of its values gets a weight and factors of its own. More
    iterations soon fit single brands and users.
    """
    return train(prepared.where(~F.col("is_test")), FM_WIDTH * len(FEATURES), factors, iterations, step, init_std, seed)


def fm_report(predicted: DataFrame) -> DataFrame:
    """One row: test rows, the share of the more common label in them, and accuracy, all by ``weight``."""
    def rows(which) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("is_test") & which, F.col("weight"))), F.lit(0))

    n, bought = rows(F.lit(True)), rows(F.col("label") == 1)
    return predicted.agg(
        n.alias("test_rows"),
        F.try_divide(F.greatest(bought, n - bought), n).alias("majority_share"),
        F.try_divide(rows(F.col("label") == F.col("prediction")), n).alias("test_accuracy"),
    )
