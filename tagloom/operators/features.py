"""Shared feature preparation for the models: vectors, scaling, bins and string indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features", dense: bool = False) -> DataFrame:
    """Numeric columns → one vector column; ``dense`` forces a dense vector (NULLs raise)."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
    if dense:
        assembled = assembled.withColumn(out, array_to_vector(vector_to_array(F.col(out))))
    return assembled


def scale(df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
    """Divide each coordinate by its sample standard deviation, without centring."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True).fit(df).transform(df)


def bucketize(df: DataFrame, splits: Mapping[str, Sequence[float]], suffix: str = "_bin") -> DataFrame:
    """Multi-column ``[lo, hi)`` bins numbered from 0; NULL stays NULL (kept as a NULL bin)."""
    cols = list(splits)
    bucketizer = Bucketizer(
        splitsArray=[list(splits[c]) for c in cols],
        inputCols=cols,
        outputCols=[c + suffix for c in cols],
        handleInvalid="keep",
    )
    out = bucketizer.transform(df)
    for c in cols:
        out = out.withColumn(c + suffix, F.when(F.col(c).isNotNull(), F.col(c + suffix).cast("int")))
    return out


def train_test(df: DataFrame, weights=(0.8, 0.2), seed: int = 11, key: str | None = None):
    """Train and test sets: ``randomSplit`` by weights and seed, or, with ``key``, the keyed
    MD5 split (repeatable whatever the partitioning; test share = second weight)."""
    if key is None:
        return tuple(df.randomSplit(list(weights), seed))
    from tagloom.functions.split import is_test

    test_percent = round(100 * weights[1] / sum(weights))
    flag = is_test(F.col(key), seed=seed, test_percent=test_percent)
    return df.where(~flag), df.where(flag)


def index_strings(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Index a string column by descending frequency (ties alphabetical); NULL rows are dropped."""
    out = out or f"{col}_index"
    indexer = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="skip")
    return indexer.fit(df).transform(df).withColumn(out, F.col(out).cast("int"))
