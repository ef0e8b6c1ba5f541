"""RFM segmentation with k-means, the elbow curve, and spending-level tags."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.tagging import tag_by_rule

# Reference k-means settings.
K, MAX_ITER, SEED = 4, 10, 100

# Spending rule codes: high, normal, low.
HIGH, NORMAL, LOW = 1, 2, 3


def rfm_points(rfm: DataFrame) -> DataFrame:
    """Users with a non-NULL m, with r, f and m as doubles."""
    return rfm.where(F.col("m").isNotNull()).select(
        "user_id", *[F.col(c).cast("double").alias(c) for c in ("r", "f", "m")]
    )


def segmentation_pipeline(k: int = K, max_iter: int = MAX_ITER, seed: int = SEED) -> Pipeline:
    """Assemble (r, f, m), divide by the sample standard deviation without centring, k-means."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
            KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster",
                   distanceMeasure="euclidean"),
        ]
    )


def cluster_users(points: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED):
    """Fit the segmentation; returns (model, ``user_id, r, f, m, cluster``).

    The points are cached for the iterative fit only; the assignment is
    lazy and recomputes them when used.
    """
    if points.isEmpty():
        return None, points.select("user_id", "r", "f", "m", F.lit(0).alias("cluster"))
    cached = points.persist()
    try:
        model = segmentation_pipeline(k, max_iter, seed).fit(cached)
    finally:
        cached.unpersist()
    out = model.transform(points).select("user_id", "r", "f", "m", F.col("cluster").cast("int"))
    return model, out


def cluster_averages(clustered: DataFrame, by: str = "user") -> DataFrame:
    """avg r, f, m per (user, cluster) or per cluster."""
    keys = ["user_id", "cluster"] if by == "user" else ["cluster"]
    return clustered.groupBy(*keys).agg(
        F.avg("r").alias("avg_r"), F.avg("f").alias("avg_f"), F.avg("m").alias("avg_m")
    )


def elbow_curve(points: DataFrame, k_min: int = 2, k_max: int = 11, max_iter: int = MAX_ITER, seed: int = SEED):
    """(k, sse) for every k in [k_min, k_max]; the scaled points are computed once and cached."""
    if points.isEmpty():
        return points.sparkSession.createDataFrame([(k, 0.0) for k in range(k_min, k_max + 1)], "k int, sse double")
    prep = Pipeline(stages=segmentation_pipeline().getStages()[:2]).fit(points)
    scaled = prep.transform(points).select("features").persist()
    rows = []
    for k in range(k_min, k_max + 1):
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(scaled)
        rows.append((k, float(model.summary.trainingCost)))
    scaled.unpersist()
    return points.sparkSession.createDataFrame(rows, "k int, sse double")


def spending_rule(v, cuts: tuple[float, float] = (400, 100)):
    """Spending code from a money column: ≥ cuts[0] high, ≥ cuts[1] normal, else low; NULL stays NULL."""
    from tagloom.functions.bands import first_match

    high, normal = cuts
    return first_match([(v >= high, HIGH), (v >= normal, NORMAL), (v.isNotNull(), LOW)])


def spending_rules(values: DataFrame, col: str = "m", cuts: tuple[float, float] = (400, 100)) -> DataFrame:
    return values.withColumn("tag_rule", spending_rule(F.col(col), cuts))


def spending_tags(values: DataFrame, tag_dict: DataFrame, col: str = "m", cuts=(400, 100)) -> DataFrame:
    """Spending level from a money column: ≥ cuts[0] high, ≥ cuts[1] normal, else low; NULL gives none."""
    return tag_by_rule(spending_rules(values, col, cuts), tag_dict, "spending")
