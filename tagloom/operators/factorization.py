"""Second-order factorization machine over categories, for rows that carry weights.

The score of a row is an intercept, a weight for each of its categories and, for each pair of them, the
product of their factors. Training is full gradient descent with adaptive steps: in every iteration Spark adds
up the gradient over all rows, and only its sum for each place reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT = -1  # its place among the sums of a gradient


def places(features: Sequence[str], width: int) -> Column:
    """One place for each feature's value. Values are hashed into ``width`` places that belong to that feature alone."""
    return F.array(*((F.pmod(F.xxhash64(c), F.lit(width)) + i * width).cast("int") for i, c in enumerate(features)))


def _places_of(batch: pa.RecordBatch) -> np.ndarray:
    found = batch.column("places")
    return found.flatten().to_numpy().reshape(len(found), -1)


class FactorizationMachine:
    """``parameters`` has a row for each place: its weight, then its factors."""

    def __init__(self, intercept: float, parameters: np.ndarray):
        self.intercept, self.parameters = intercept, parameters

    def raw(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each row of places before the logistic function, and the sums of its factors."""
        found = self.parameters[at]
        sums = found[:, :, 1:].sum(axis=1)
        pairs = (sums**2).sum(axis=1) - (found[:, :, 1:] ** 2).sum(axis=(1, 2))
        return self.intercept + found[:, :, 0].sum(axis=1) + pairs / 2, sums

    def gradient(self, at: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The sums of the logistic loss's gradient over the rows, for the intercept and for the parameters."""
        raw, sums = self.raw(at)
        error = weight * (1 / (1 + np.exp(-raw)) - label)
        n, of = len(self.parameters), at.ravel()
        each = np.repeat(error, at.shape[1])
        linear = np.bincount(of, each, n)
        factors = [np.bincount(of, np.repeat(error * s, at.shape[1]), n) for s in sums.T]
        total = np.column_stack([linear, *factors])
        total[:, 1:] -= self.parameters[:, 1:] * linear[:, None]
        return float(error.sum()), total

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``rawPrediction`` and ``prediction`` (0 or 1) instead of ``places``."""
        kept = [c for c in rows.columns if c != "places"]
        sent = rows.sparkSession.sparkContext.broadcast((self.intercept, self.parameters))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = FactorizationMachine(*sent.value)
            for batch in batches:
                raw = model.raw(_places_of(batch))[0] if batch.num_rows else np.zeros(0)
                columns = [*map(batch.column, kept), pa.array(raw), pa.array((raw >= 0).astype(float))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "rawPrediction", "prediction"])

        fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
        return rows.mapInArrow(run, ", ".join([*fields, "rawPrediction double", "prediction double"]))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(INTERCEPT, [self.intercept]), *enumerate(self.parameters.tolist())]
        spark.createDataFrame(rows, "place int, parameters array<double>").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorizationMachine:
        first, *rest = spark.read.parquet(path).orderBy("place").collect()
        return cls(first.parameters[0], np.array([row.parameters for row in rest]))


def _summed(model: FactorizationMachine, rows: DataFrame) -> tuple[float, np.ndarray]:
    """The gradient over all ``rows (places, label, weight)``."""
    size = model.parameters.shape[1]
    names = [f"g{i}" for i in range(size)]
    sent = rows.sparkSession.sparkContext.broadcast((model.intercept, model.parameters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactorizationMachine(*sent.value)
        intercept, total = 0.0, np.zeros_like(model.parameters)
        for batch in batches:
            if batch.num_rows:
                one, many = model.gradient(_places_of(batch), batch.column("label").to_numpy(), batch.column("weight").to_numpy())
                intercept, total = intercept + one, total + many
        used = np.flatnonzero(total.any(axis=1))
        sums = np.vstack([[intercept] + [0.0] * (size - 1), total[used]])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(INTERCEPT, used), pa.int32()), *map(pa.array, sums.T.copy())], ["place", *names])

    parts = rows.select("places", F.col("label").cast("double").alias("label"), F.col("weight").cast("double").alias("weight"))
    parts = parts.mapInArrow(run, ", ".join(["place int", *(f"{c} double" for c in names)]))
    found = parts.groupBy("place").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    sent.unpersist()
    at, sums = found["place"].to_numpy(), np.column_stack([found[c].to_numpy() for c in names])
    total = np.zeros_like(model.parameters)
    total[at[at != INTERCEPT]] = sums[at != INTERCEPT]
    return float(sums[at == INTERCEPT, 0].sum()), total


def train(rows: DataFrame, n_places: int, factors: int, iterations: int, step: float, init_std: float, seed: int) -> FactorizationMachine:
    """Fit ``rows (places, label, weight)`` with labels 0 and 1. A row of weight n counts as n equal rows."""
    weight = rows.agg(F.sum("weight")).first()[0] or 1
    parameters = np.zeros((n_places, factors + 1))
    parameters[:, 1:] = np.random.default_rng(seed).normal(0, init_std, (n_places, factors))
    values = np.append(parameters.ravel(), 0.0)  # the intercept comes last
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, iterations + 1):
        intercept, sums = _summed(FactorizationMachine(values[-1], values[:-1].reshape(parameters.shape)), rows)
        slope = np.append(sums.ravel(), intercept) / float(weight)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - step * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.999**i)) + 1e-8)
    return FactorizationMachine(float(values[-1]), values[:-1].reshape(parameters.shape))
