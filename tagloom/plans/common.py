"""Shared pieces of the jobs: the reference date and table access."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.tables import read_table

# Reference date ("as of") of the shop data.
AS_OF = "2020-05-30"


class Tables:
    """Lazy access to the raw tables of one data folder, with fixed schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def tasks_for(rows: DataFrame, each: int) -> int:
    """So many tasks that each gets about ``each`` of the rows, and at least as many as run at once."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // each))


SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL over the raw tables (as views under their names) stating what a job returns."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
